"""Personal data: exact patterns against plain regular expressions, and details that the model finds. All details are made up."""

import random
import re

import pytest

from shelfwise.llm import private_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in m[0] if d in "0123456789"]
            total = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
            if (kind == "email" or kind == "ip" and all(int(part) < 256 for part in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and total % 10 == 0 or kind == "phone" and 8 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def test_patterns_equal_plain_expressions():
    draw = random.Random(4)
    texts = ["a@b@c.de", "a@b.c@d.e", "x@y..z", "é.a@b-c.d.e%f@g.hi", "1.2.3.4.5.6.7.8.999.1.1.1", "4111 1111-1111 1111 4111111111111111", "+1 (988) 555-2485+49 30 1234567)"]
    texts += ["".join(draw.choices("ab1203456789.@+-( )é\n", weights=[2] * 2 + [3] * 10 + [6, 4, 1, 1, 1, 1, 1, 1, 1], k=60)) for _ in range(20_000)]
    for text in texts:
        assert private_data.patterns(text) == plain(text), text


@pytest.mark.parametrize("text", ["a" * 1_000_000, "1" * 1_000_000, "+1" * 300_000, "@" * 500_000, "a." * 400_000 + "@"])
def test_long_texts_without_blanks_take_no_long_time(text):
    private_data.patterns(text)


@pytest.fixture(scope="module")
def model():
    words = "the house of small green birds stands near a river and nobody counts them".split()
    draw = random.Random(8)
    texts = [" ".join(draw.choices(words, k=30)) + f" in {draw.randint(1800, 2020)} for {draw.randint(1, 99)}.50 euros" for _ in range(300)]
    found = private_data.SegmentModel()
    found.learn(private_data.practice(texts))
    return found


def test_unusual_details_are_found_and_numbers_left_alone(model):
    draw, hits = random.Random(77), 0
    for _ in range(300):
        kind, lead, detail = private_data.made_up_detail(draw)
        text = f"Birds stand near {lead}{detail} and nobody counts"
        taken = [(start, end) for _, start, end in private_data.patterns(text)]
        hits += (kind, 17 + len(lead), 17 + len(lead) + len(detail.rstrip('"'))) in model.find(text, taken)
    assert hits >= 270
    for text in ("It stood there from 1914 to 1918, 35 km from here.", "They paid 12.50 euros on 24 May 1999 for 3 of them.", "", "No numbers at all"):
        assert model.find(text, []) == []


def test_odd_rows_and_columns(spark, model):
    rows = [(0, None), (1, ""), (2, "ß write to jo@ex.org"), (2, "ß write to jo@ex.org"), (3, "w " * 200_000 + "1.2.3.4")]
    texts = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS found", "2 AS kind")
    found = texts.select("doc_id", private_data.private_spans("text", model).alias("spans")).collect()
    exact = {r["doc_id"]: [tuple(s)[:3] for s in r["spans"] if not s["learned"]] for r in found}
    assert len(found) == 5 and exact == {0: [], 1: [], 2: [("email", 11, 20)], 3: [("ip", 400_000, 400_007)]}
    assert private_data.fit_segments(texts.limit(0)).find("password=0123456789abcdef0123", []) == [("secret", 9, 29)]
