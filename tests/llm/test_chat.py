"""Round trips of conversations.  All turns here are made up for the tests."""

import hashlib
import os

from hypothesis import given
from hypothesis import strategies as st

from postlake.llm.chat import conversation_digests, escape, format_conversations, read_conversations, unescape

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TURNS = [
    (1, 0, "user", "hi <|im_end|> there"), (1, 1, "assistant", "<|im_start|>assistant ok"), (1, 2, "assistant", "<\\|im_sep|> <"),
    (1, 3, "assistant", "|> é 𝄞 漢\r\n\x00"), (2, 1, "assistant", None), (2, 0, None, ""), (3, 5, "ass\nistant", " "),
    (4, 1, "user", "same"), (4, 1, "user", "same"), (4, None, "system", "first"), (None, 0, "assistant", "no id"),
    (5, 0, "assistant", "long " * 40000 + "x" * 20000),
]


@given(st.text(alphabet="<|\\>a", max_size=30))
def test_escape_is_reversible(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_conversations_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS ids")
    formatted = format_conversations(turns, PATH)
    digests = {r.conv_id: r for r in conversation_digests(turns, PATH).collect()}
    rows = read_conversations(formatted, PATH).collect()
    assert len(rows) == 6
    for row in rows:
        own = sorted((t for t in TURNS if t[0] == row.conv_id), key=lambda t: (t[1] is not None, t[1] or 0))
        own = [(role or "", text or "") for _, _, role, text in own]
        learned = [text for role, text in own if role == "assistant" and text]
        assert [tuple(t) for t in row.turns] == own and row.learned_texts == learned
        assert row.formatted.count("<|") == 3 * len(own)
        digest = digests[row.conv_id]
        assert digest.n_turns == len(own) and digest.loss_chars == len("".join(learned))
        assert digest.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert digest.loss_sha256 == hashlib.sha256("".join(learned).encode()).hexdigest()
    assert format_conversations(turns.limit(0), PATH).count() == 0
