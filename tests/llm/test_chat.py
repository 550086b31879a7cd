"""Chat formatting round trips; all turns are made up for the tests."""

from tripscope.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string, mask string, ids string"


def test_turns_and_learned_text_survive(spark):
    turns = [
        ("assistant", "<|end|> a <\\|x <|<||> \n\n 中文 é "), ("<|turn|>", ""), ("assistant", ""),
        ("assistant", "  \n\t <|endoftext|> 😀"), ("user", "\n"), ("user", "\n"),
    ]
    rows = [(1, i, role, text, "z", "z") for i, (role, text) in enumerate(turns)]
    rows += [(2, None, None, None, None, None), (None, 0, "assistant", "no id", None, None)]
    found = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert [tuple(t) for t in found[1]["turns"]] == turns
    assert found[1]["learned"] == "".join(text for role, text in turns if role == "assistant")
    assert [tuple(t) for t in found[2]["turns"]] == [("", "")] and found[2]["learned"] == ""
    assert found[None]["learned"] == "no id"
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_escape_is_reversible():
    for text in ("<|", "<\\|", "<\\\\|", "<<||", "\\<|>", "<", "|"):
        assert chat.unescape(chat.escape(text)) == text
        assert "<|" not in chat.escape(text)
