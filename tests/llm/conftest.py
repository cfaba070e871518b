"""Small document tables, made up for the tests."""

import random

import pytest


def prose(seed: int, n: int, size: int = 4000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Nulls, blanks, white space of all kinds, copies, near copies, shared passages and a very long text."""
    a, b, shared = prose(1, 300), prose(2, 260), prose(3, 70)
    near = [*a[:150], "changed", *a[151:]]
    return {
        1: None,
        2: "",
        3: " \t\n",
        4: " ".join(a),
        5: "\n".join(a),
        6: " ".join(near).upper(),
        7: " ".join(b[:100] + shared + b[100:]),
        8: " ".join(prose(4, 90) + shared + prose(5, 90)),
        9: "only four words here",
        10: "Only four words here",
        11: "a a a a\na a a a\nb # b $ b",
        12: " ".join(prose(6, 30_000)),
        13: "mail me.now@a-b.example.org, ip 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, call +1 (212) 555-0100.",
        14: "é" * 30 + " x@y.zz_w@v.uu 1.2.3.4.5.6.7.8 12 GB82 WEST 1234 5698 7654 32",
        15: "end<|endoftext|>start <|endoftext|><|endoftext |>",
    }


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The texts above, with extra columns whose names clash with those that operators add."""
    rows = [(i, t, None if i == 4 else "en", "s" if i % 2 else None, 0, "x", 1.0) for i, t in odd_texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, measures string, spans double")
