"""How many guesses a password withstands: the cheapest way to put it together from guessable pieces.

``guess_cost`` splits a value into words, dates, repeats, keyboard walks and
single characters so that the sum of the pieces' costs is smallest, by
dynamic programming over the positions.  Words come from ``words.txt``; letters
that follow each other as in those words cost less than arbitrary ones, so names
and rare words stay cheap too.  Costs are decimal logarithms of numbers of guesses.
"""

from __future__ import annotations

import math
import pkgutil
import re
from collections import Counter
from functools import cache

# Words often found in passwords and placeholders, the most usual first.
COMMON_WORDS = (
    "password", "admin", "test", "example", "changeme", "secret", "token", "user", "root", "letmein", "welcome",
    "default", "null", "none", "true", "false", "your", "key", "api", "demo", "sample", "dummy", "placeholder", "login",
    "guest", "master", "hello", "dragon", "monkey", "football", "baseball", "iloveyou", "sunshine", "princess", "shadow",
    "superman", "batman", "michael", "jordan", "summer", "winter", "spring", "autumn", "love", "pass", "word", "here",
    "value", "string", "public", "private", "server", "client", "database", "local", "host", "prod", "dev", "stage",
    "config", "env", "required", "optional", "redacted", "hidden", "insert", "replace", "enter", "this", "that", "the",
    "and", "for", "with", "from", "not", "set", "get", "new", "old", "my", "me", "is", "in", "to", "of", "access",
    "account", "system", "service", "manager", "company", "office", "home", "house", "computer", "internet", "monday",
    "friday", "january", "december", "chocolate", "cookie", "pepper", "ginger", "flower", "soccer", "hockey", "killer",
    "trustno", "starwars", "freedom", "whatever", "qazwsx", "ninja", "mustang", "access", "thunder", "matrix",
)
# Words that hold sentences together.
LINKING_WORDS = frozenset("""
a an and are as at be been but by can could do does for from had has have he her his how i if in is it its may me must my no nor not of on or
our shall she should so than that the their them then there these they this those to us was we were what when where which who why will with
would you your all also always any ever just more most never now only other out please some too up very
au aux ce ces cette dans de des du elle en est et il ils je la le les leur lui mais ne nous on ou par pas pour qu que qui sa se ses son sont sur
tu un une vous
aber als am auf aus bei bin bist da das dass dem den der die du ein eine einen einer er es für hat ich ihr im ist man mit nach nicht oder sich sie
sind so um und uns vom von vor war was wenn wer wie wir zu zum zur
al como con del el ella en es eso esta este la las lo los más mi muy no nos o para pero por que se ser si sin su sus te tu una y ya
""".split())
LONGEST_WORD = 16
# Letters that passwords write as look-alike signs.
LOOKALIKES = str.maketrans({"@": "a", "4": "a", "3": "e", "1": "i", "!": "i", "0": "o", "$": "s", "5": "s", "7": "t"})
# Rows of a keyboard and the alphabet and digits in order: runs along them, either way, are walks.
WALK_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz", "0123456789")
NEXT_KEYS = {a + b for row in WALK_ROWS for line in (row, row[::-1]) for a, b in zip(line, line[1:])}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:(?:19|20)\d\d|\d\d)")

BRUTE_FORCE = 1.0  # a character that belongs to no pattern
JOINT = 0.5  # a blank, hyphen, underscore or full stop between words
SENTENCE = 9.0  # sentences are tried from collections of texts
DATE_COST = math.log10(366 * 120)
YEAR_COST = math.log10(120)
WALK_START = math.log10(2 * sum(map(len, WALK_ROWS)))


@cache
def word_ranks() -> dict[str, int]:
    """Place of every known word, the most usual first."""
    lines = pkgutil.get_data(__package__, "words.txt").decode().splitlines()
    words = [word for line in lines if not line.startswith("#") for word in line.split()]
    return {word: rank for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *sorted(LINKING_WORDS), *words]), 1)}


@cache
def letter_costs() -> dict[str, float]:
    """Cost of the last of three or four letters in a row, where the known words make it cheaper than an arbitrary one."""
    costs = {}
    for size in (3, 4):
        rows = Counter(word[i:i + size] for word in word_ranks() for i in range(len(word) - size + 1))
        starts = Counter()
        for row, count in rows.items():
            starts[row[:-1]] += count
        costs.update((row, -math.log10(count / (starts[row[:-1]] + 5))) for row, count in rows.items())
    return {row: cost for row, cost in costs.items() if cost < BRUTE_FORCE}


def is_sentence(value: str) -> bool:
    """Whether ``value`` is three known words or more, two fifths of them or more linking words."""
    words = re.sub(r"[.,:;?!]+(?=\s|$)", "", value.lower()).split()
    return (len(words) > 2 and 5 * sum(word in LINKING_WORDS for word in words) >= 2 * len(words)
            and all(word in LINKING_WORDS or word in word_ranks() for word in words))


def guess_cost(value: str) -> float:
    """Decimal logarithm of the guesses that ``value`` withstands; 0 for an empty value.

    Every position takes the cheapest of: one more character, or a
    word, date, repeated character or keyboard walk that ends there.  Runs of
    repeats and walks are followed as they go on, so the work grows in
    proportion with the length.
    """
    plain = value.lower()
    if len(plain) != len(value):  # a few letters change length in lower case
        plain = value
    unmasked = plain.translate(LOOKALIKES)
    ranks, letters = word_ranks(), letter_costs()
    best = [0.0] + [math.inf] * len(plain)
    repeat_from = walk_from = math.inf  # cheapest start of the run that is going on, before its length counts
    repeat_start = walk_start = 0
    for end in range(1, len(plain) + 1):
        dated = DATE.match(plain, end - 1)
        if dated:
            price = YEAR_COST if dated.end() - end == 3 else DATE_COST
            best[dated.end()] = min(best[dated.end()], best[end - 1] + price)
        here = plain[end - 1]
        cost = best[end - 1] + BRUTE_FORCE
        # letters of mixed case follow no word
        if end > 2 and (value[end - 2:end].islower() or value[end - 3:end].isupper()):
            cost = best[end - 1] + min(letters.get(plain[max(0, end - size):end], BRUTE_FORCE) for size in (3, 4))
        if end > 1 and here == plain[end - 2]:
            cost = min(cost, repeat_from + math.log10(end - repeat_start))
        else:
            repeat_start, repeat_from = end - 1, best[end - 1] + BRUTE_FORCE
        if end > 1 and plain[end - 2:end] in NEXT_KEYS:
            if end - walk_start >= 3:
                cost = min(cost, walk_from + math.log10(end - walk_start))
        else:
            walk_start, walk_from = end - 1, best[end - 1] + WALK_START
        for begin in range(max(0, end - LONGEST_WORD), end - 1):
            for text, extra in ((plain, 0.0), (unmasked, 0.5)):
                rank = ranks.get(text[begin:end])
                if rank:
                    shout = 0.0 if value[begin:end].islower() else 0.5
                    before = best[begin]
                    if begin > 1 and plain[begin - 1] in " -_." and plain[begin - 2].isalpha():
                        before = min(before, best[begin - 1] + JOINT)
                    cost = min(cost, before + math.log10(rank + 1) + extra + shout)
        best[end] = min(cost, best[end])
    return min(best[-1], SENTENCE) if is_sentence(value) else best[-1]
