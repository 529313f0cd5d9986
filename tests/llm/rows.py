"""Small documents that the tests build; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_WORDS = "river stone Lamp garden window paper cloud träne ciudad 漢字 winter bridge copper lantern 12 meadow".split()


def prose(rng, n):
    return " ".join(rng.choice(_WORDS) + rng.choice(["", "", "s", "ing", "ed", "."]) for _ in range(n))


def odd_documents(seed=7):
    """Copies, near copies, shared lines and passages, nulls, blanks and a very long text."""
    rng = random.Random(seed)
    shared = prose(rng, 60)
    lines = [prose(rng, 9) for _ in range(5)]
    base = prose(rng, 120)
    texts = [prose(rng, rng.randint(1, 200)) for _ in range(30)]
    texts += [f"{prose(rng, 20)} {shared} {prose(rng, 20)}" for _ in range(6)]
    texts += ["\n".join([prose(rng, 9), *rng.sample(lines, 3), prose(rng, 2), rng.choice(lines)]) for _ in range(12)]
    texts += [base] * 5 + [base.replace(" ", "  ", 1), base + " end", base.upper()]
    texts += ["", " ", "\n\n", "a", "a b", "x" * 5000, "ab " * 2000, prose(rng, 20_000), "  \t" + lines[0].upper() + "\r\n"]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b"]), len(t)) for i, t in enumerate(texts)]
    rows += [(900, None, "en", "a", None), (None, base, None, None, 1), (None, None, None, None, None)]
    return rows + [rows[3], rows[3], (3, "another text under the same id " + lines[1], "en", "a", 3)]
