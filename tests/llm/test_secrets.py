import hashlib
import re

from shiftwise.llm.guess_cost import guess_cost
from shiftwise.llm.secrets import find_secrets, redact_secrets, secret_spans

# Credentials in this file are made up for the tests.
KEY = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"


def plain_spans(text):
    """The fixed shapes by their patterns, failing matches dropped afterwards."""
    found = []
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for m in re.finditer(pattern, text, re.I | re.A):
        found += [(m.start(), 0, f"assign:{m.start()}:{m.end()}")] * (len(m[2]) >= 6)
    for m in re.finditer("AKIA[A-Z0-9]+", text):
        found += [(m.start(), 1, f"access:{m.start()}:{m.end()}")] * (len(m[0]) >= 20)
    for m in re.finditer("[0-9a-f]+", text):
        found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}")] * (len(m[0]) >= 24)
    return ",".join(x[2] for x in sorted(found))


def test_guess_costs():
    assert guess_cost("") == 0
    easy = ["password", "P@ssw0rd", "aaaaaaaaaaaaaaaa", "qwertyuiop", "1234567890", "2024-05-17", "changeme2023", "letmein!!"]
    hard = ["x9$Kq2!vLr7#", KEY, "Zr4-kPw9_tQx"]
    assert max(map(guess_cost, easy)) < 8 < 11 < min(map(guess_cost, hard))
    assert guess_cost("2024") < guess_cost("2749")
    assert guess_cost("a" * 100_000) < 10


def test_words_and_sentences_are_cheaper_than_random_letters():
    easy = ["perseverance", "Schwarzenegger", "uncharacteristically", "self-discipline", "never give up on your dreams"]
    hard = ["KxqWvTzLmPrBnHs", "kxqwvtzlmprbnhs", "correct horse battery staple"]
    assert max(map(guess_cost, easy)) < 10 < 14 < min(map(guess_cost, hard))


def test_letters_sentence_ends_and_quoted_phrases():
    assert find_secrets("pwd: KxqWvTzLmPrBnHs") == [(5, 3, 20)]
    assert find_secrets("The secret is perseverance.") == find_secrets('The secret is "to love what you do".') == []
    assert find_secrets("The pwd is KxqWvTzLmPrBnHs.") == [(11, 3, 26)]
    assert find_secrets('passphrase: "correct horse battery staple"') == [(13, 3, 41)]
    assert find_secrets("passphrase: 'correct horse battery staple'") == [(13, 3, 41)]


def test_spans_match_patterns_and_hard_values_are_added(spark):
    texts = [None, "", f"é token = \"{KEY}\" end", "password: short", "Secret='abc.def' passwd=token: abcdefgh", "toKen:abcdef",
             "AKIA" + "A1" * 8 + " AKIASHORT", "x" * 50 + "a" * 30, "our pwd is x9$Kq2!vLr7# now", "the password is password123",
             "bearer of the message that was announced", "token token token ſecret=abcdefg"]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    out = secret_spans(rows).orderBy("doc_id").collect()
    for text, row in zip(texts, out):
        base = plain_spans(text or "")
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest(), text
        assert ",".join(s for s in row.spans.split(",") if not s.startswith("guess")) == base
    assert [r.doc_id for r in out if r.n_guess] == [2, 8]
    assert out[8].spans == "guess:11:23"
    assert secret_spans(rows.limit(0)).count() == 0


def test_redaction(spark):
    rows = spark.createDataFrame([(1, f"a token={KEY}.", "k"), (2, None, None), (3, "clean", "k")], "doc_id long, text string, mask string")
    out = redact_secrets(rows).orderBy("doc_id").collect()
    assert [tuple(r) for r in out] == [(1, "a [secret]", "k"), (2, None, None), (3, "clean", "k")]
