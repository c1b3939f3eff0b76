import hashlib
import random

from shiftwise.llm.chat_windows import CONTROL, conversation_windows, escape, read_turns, unescape, window_digests, windows

# Chat turns in this file are made up for the tests.
PIECES = ["</s>", "[INST]", "[/INST]", "<", "[", "\\", "/", "<<SYS>>", "[\\INST]", "<s>", " ok ", "é", "\n", "INST]", "<<", "[ROLE]", "[/TURN]"]


def test_escaping_round_trip():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(8)))
        assert unescape(escape(text)) == text and not CONTROL.search(escape(text))


def test_windows_keep_budget_and_every_target_once():
    rng = random.Random(2)
    for _ in range(300):
        turns = [(rng.choice(["user", "assistant", "tool", ""]), "".join(rng.choice(PIECES) for _ in range(rng.randrange(20))))
                 for _ in range(rng.randrange(1, 30))]
        if rng.random() < 0.5:
            turns[0] = ("system", "be [INST] kind")
        out = list(windows(turns, 40, 15))
        again, learned = [], []
        for number, repeated, tokens, text, targets in out:
            own = read_turns(text)
            assert tokens <= 40 or len(own) - repeated == 1
            assert turns[0][0] != "system" or own[0] == turns[0]
            history = own[turns[0][0] == "system" and number > 0:repeated]
            assert not history or history == again[-len(history):]
            again += own[repeated:]
            learned += [unescape(text[t["start"]:t["end"]]) for t in targets]
        assert again == turns and learned == [t for r, t in turns if r == "assistant"]
        assert any(w[1] > (turns[0][0] == "system") for w in out) or len(out) < 4


def test_digests_match_source(spark):
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice([None, "</s>[INST] ok [/INST]", "words " * rng.randrange(900)]), "x")
            for c in [None, *range(30)] for t in range(rng.randrange(1, 12))]
    rows += [(5, 0, "assistant", "twice", "x")] * 2
    table = spark.createDataFrame(rng.sample(rows, len(rows)), "conv_id long, turn long, role string, text string, window string")
    out = {r.conv_id: r for r in window_digests(conversation_windows(table)).collect()}
    by_conversation = {}
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[0] or -1, r[1], r[2] or "", r[3] or "")):
        by_conversation.setdefault(c, []).append((role or "", text or ""))
    assert out.keys() == by_conversation.keys()
    for c, turns in by_conversation.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        assert (out[c].n_turns, out[c].loss_chars) == (len(turns), len(learned))
        assert out[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert out[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert window_digests(conversation_windows(table.limit(0))).count() == 0
