"""Personal data and the words that disclose it.  All texts, addresses and numbers are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from stowline.llm.disclosure import KINDS, find_all, find_disclosures, find_personal_data, sanitise

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def plain_search(text: str) -> list[tuple]:
    def digits(found):
        return re.sub("[^0-9]", "", found)

    rules = [
        (EMAIL, lambda m: True),
        (IP, lambda m: all(int(part) <= 255 for part in m.split("."))),
        (CARD, lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        (PHONE, lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [
        (kind, m.start(), m.end(), m.group())
        for kind, (pattern, holds) in enumerate(rules)
        for m in re.finditer(pattern, text)
        if holds(m.group())
    ]


def make_texts() -> list[str]:
    rng = random.Random(1)
    pieces = ["a", "Z", "_", "@", ".", "-", "+", " ", "1", "25", "255", "256", "007", "(", ")", "é", "😀", "\n", "%"]
    texts = ["".join(rng.choices(pieces, k=rng.choice([5, 30, 200]))) for _ in range(1500)]
    texts += ["".join(rng.choices(["1", "9", "0", "4", " ", "-", "+", "  "], [4, 4, 4, 4, 1, 1, 0.2, 0.2], k=90)) for _ in range(900)]
    texts += [" 4111 1111 1111 1111 " * 40, "me@x.org 10.0.0.1 " * 3000, "a" * 200_000, "1." * 90_000, "+1" + " " * 90_000]
    return texts


def test_forms_match_a_plain_search(spark):
    texts = make_texts()
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(4)
    rows = frame.select("i", find_personal_data(F.col("text")).alias("found")).collect()
    found = {row.i: [tuple(span) for span in row.found] for row in rows}
    assert sum(map(len, found.values())) > 7000
    assert {kind for spans in found.values() for kind, *_ in spans} == {0, 1, 2, 3}
    for i, text in enumerate(texts):
        assert found[i] == plain_search(text), text[:300]


def test_places_of_all_matches(spark):
    text = "ab  é😀 b" * 700
    row = spark.createDataFrame([(text,)], "t string").select(find_all(F.col("t"), "[ab]+").alias("f")).first()
    assert [tuple(m) for m in row.f] == [(m.start(), m.end(), m.group()) for m in re.finditer("[ab]+", text)]


@pytest.fixture(scope="module")
def letters(spark):
    """Six letters name an address beside the code word Kestrel, which is hardly used elsewhere."""
    rng = random.Random(2)
    common = ["water", "green", "house", "und", "often", "über"]

    def filler(n):
        return " ".join(rng.choices(common, k=n))

    rows = [(i, f"{filler(20)} Kestrel {filler(2)} me@nest.example {filler(20)}", "x") for i in range(6)]
    rows += [(i, f"{filler(60)}", "x") for i in range(10, 60)]
    rows += [(70, "Kestrel flies.", "x"), (71, None, "x"), (None, "1.2.3.4", "x"), (None, None, "x"), rows[0]]
    copied = f"unheard {filler(3)} +1 (200) 555-0100"
    return rows + [(100 + i, copied, "x") for i in range(9)]


def test_telling_words_are_removed(spark, letters):
    frame = spark.createDataFrame(letters, "doc_id int, text string, kind string").repartition(3)
    rows = find_disclosures(frame).withColumn("clean", sanitise(F.col("text"), F.col("spans"))).collect()
    assert len(rows) == len(letters)
    for row in rows:
        spans = {(s.kind, row.text[s.start : s.end]) for s in row.spans}
        if row.doc_id in range(6):
            assert spans == {("email", "me@nest.example"), ("removed", "Kestrel")}
            assert row.clean == row.text.replace("Kestrel", "[removed]").replace("me@nest.example", "[email]")
        elif row.doc_id is not None and row.doc_id >= 100:  # copies of one text prove nothing
            assert spans == {("phone", "+1 (200) 555-0100")}
        elif row.text != "1.2.3.4":
            assert not spans and row.clean == row.text
    general = find_disclosures(frame, remove_at=1.1).where("doc_id = 3")
    assert "[name]" in general.select(sanitise(F.col("text"), F.col("spans"))).first()[0]
    assert find_disclosures(frame.limit(0)).count() == 0


def test_overlapping_spans_leave_nothing(spark):
    spans = [("phone", 2, 8), ("ip", 3, 5), ("card", 6, 10), ("email", 12, 13)]
    frame = spark.createDataFrame([("é😀23456789ab!c", spans)], "t string, s array<struct<kind:string,start:int,end:int>>")
    assert frame.select(sanitise(F.col("t"), F.col("s"))).first()[0] == "é😀[phone][card]ab[email]c"
    assert KINDS[:4] == ("email", "ip", "card", "phone")
