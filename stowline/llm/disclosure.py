"""Personal data, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
Taking them out isn't enough if a word beside them is hardly used anywhere else:
whoever reads the word knows whose address stood there.  How much a word tells
is estimated from the whole corpus.  If it stands near an address more often than
chance would have it, its pointwise mutual information with the address, as a
share of the information in the address itself, is its disclosure: 1 if the word
stands nowhere else, 0 if it says nothing.  Words above one threshold are removed,
those above a lower one are replaced by their kind.

Everything is a column expression.  Regular expressions give matches without
their places, so places are counted from the lengths of matches and of the text
between them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.llm.tables import columns_as, staged

CHUNK = 512
SALTS = 32
WORD = "[\\p{L}\\p{M}\\p{N}]+"
UTF_32 = "UTF-32"  # four bytes a character, so that slices need no search
#: Kinds of spans, in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone", "removed", "generalised")

# Possessive quantifiers and a fixed start keep long runs of one kind of character linear.
LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = f"(?:\\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++"
IP = "(?<![0-9])[0-9]++(?:\\.[0-9]++){3}+"
CARD = "(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = "\\+[0-9][ ().0-9-]+[0-9]"
TO_255 = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})?"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


#: For each kind with a form: its pattern, and what a match must also satisfy.
FORMS: tuple[tuple[str, Callable[[Column], Column]], ...] = (
    (EMAIL, lambda found: F.lit(True)),
    (IP, lambda found: found.rlike(f"^{TO_255}(?:\\.{TO_255}){{3}}$")),
    (CARD, lambda found: F.call_function("luhn_check", _digits(found))),
    (PHONE, lambda found: F.char_length(_digits(found)).between(8, 15)),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Of an array of numbers, the first one, the first two combined, and so on.

    Appending copies an array, so chunks are combined by themselves and then
    with what comes before them."""

    def fold(items: Column) -> Column:
        return F.reduce(
            items, F.array(F.lit(0)), lambda done, x: F.array_append(done, combine(F.element_at(done, -1), x))
        )

    def joined(chunks: Column) -> Column:
        before = fold(F.transform(chunks, lambda chunk: F.element_at(chunk, -1)))
        return _let(
            before,
            lambda start: F.flatten(
                F.transform(
                    chunks,
                    lambda chunk, i: F.transform(
                        F.slice(chunk, F.lit(2), F.size(chunk) - 1), lambda x: combine(F.get(start, i), x)
                    ),
                )
            ),
        )

    starts = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / CHUNK).cast("int"))
    chunks = F.transform(starts, lambda i: fold(F.slice(values, i * CHUNK + 1, F.lit(CHUNK))))
    return F.when(F.size(values) > 0, _let(chunks, joined)).otherwise(F.array().cast("array<int>"))


def find_all(text: Column, pattern: str) -> Column:
    """All matches as ``start``, ``end`` (characters, end excluded) and ``value``."""

    def place(found: Column, between: Column) -> Column:
        lengths = F.transform(found, lambda m, i: F.char_length(m) + F.char_length(F.get(between, i)))
        return _let(
            running(lengths, lambda a, b: a + b),
            lambda ends: F.transform(
                found,
                lambda m, i: F.struct(
                    (F.get(ends, i) - F.char_length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("value")
                ),
            ),
        )

    def places(found: Column) -> Column:
        between = _let(F.split(text, pattern, -1), lambda parts: place(found, parts))
        return F.when(F.size(found) > 0, between).otherwise(
            F.array().cast("array<struct<start:int,end:int,value:string>>")
        )

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), places)


def find_personal_data(text: Column) -> Column:
    """Matches of all forms, each with its ``kind`` as a place in KINDS, by kind and start."""

    def of_kind(kind: int, pattern: str, holds: Callable[[Column], Column]) -> Column:
        matches = F.filter(find_all(text, pattern), lambda m: holds(m["value"]))
        return F.transform(
            matches,
            lambda m: F.struct(
                F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")
            ),
        )

    return F.concat(*(of_kind(kind, *form) for kind, form in enumerate(FORMS)))


def _piece(points: Column, start: Column, end: Column) -> Column:
    """Characters from ``start`` to ``end`` of a text in UTF-32."""
    return F.decode(F.substr(points, start * 4 + 1, F.greatest((end - start) * 4, F.lit(0))), UTF_32)


def _words_near(text: Column, found: Column, reach: int) -> Column:
    """The words within ``reach`` characters of each match, up to the next
    match on either side; words that the edge may cut are left out."""

    def beside(points: Column, spans: Column, ends: Column) -> Column:
        def around(span: Column, i: Column) -> Column:
            left = F.greatest(F.when(i > 0, F.get(ends, i - 1)).otherwise(0), span["start"] - reach)
            right = F.least(F.coalesce(F.get(spans, i + 1)["start"], span["end"] + reach), span["end"] + reach)
            windows = F.struct(
                _piece(points, left, span["start"]).alias("before"), _piece(points, span["end"], right).alias("after")
            )

            def words(window: Column) -> Column:
                before = F.filter(
                    find_all(window["before"], WORD), lambda w: (w["start"] > 0) | (left > span["start"] - reach)
                )
                after = F.filter(
                    find_all(window["after"], WORD), lambda w: (w["end"] < reach) | (right < span["end"] + reach)
                )

                def placed(part: Column, offset: Column) -> Column:
                    return F.transform(
                        part,
                        lambda w: F.struct(
                            F.concat_ws(":", span["kind"], F.lower(span["value"])).alias("entity"),
                            F.xxhash64(window).alias("context"),
                            F.lower(w["value"]).alias("term"),
                            (w["start"] + offset).alias("start"),
                            (w["end"] + offset).alias("end"),
                        ),
                    )

                return F.concat(placed(before, left), placed(after, span["end"]))

            return _let(windows, words)

        return F.flatten(F.transform(spans, around))

    in_order = F.array_sort(found, lambda a, b: a["start"] - b["start"])
    return _let(
        F.encode(text, UTF_32),
        lambda points: _let(
            in_order,
            lambda spans: _let(
                running(F.transform(spans, lambda s: s["end"]), F.greatest), lambda ends: beside(points, spans, ends)
            ),
        ),
    )


def telling_words(
    text: DataFrame, near: DataFrame, min_contexts: int, generalise_at: float, remove_at: float
) -> DataFrame:
    """``entity``, ``term`` and ``kind`` of the words that disclose an entity.

    ``text`` holds the corpus, ``near`` the words beside each entity."""
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    pairs = (
        near.groupBy("entity", "term", "context")
        .agg(F.count("*").alias("n"))
        .groupBy("entity", "term")
        .agg(F.sum("n").alias("together"), F.count("*").alias("contexts"))
        .where(F.col("contexts") >= min_contexts)
    )
    totals = staged(text.select(words.alias("term")).groupBy("term").agg(F.count("*").alias("n")), "disclosure/words")
    corpus = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    beside = near.groupBy("entity").agg(F.count("*").alias("beside"))
    spread = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    common = totals.join(pairs.select("term").distinct(), "term", "left_semi").withColumn("salt", spread)
    chance = F.ln(F.lit(float(corpus)) / F.col("beside"))
    surprise = F.ln(F.col("n") / F.least("n", "together"))
    disclosure = F.when(chance > 0, 1 - surprise / chance).otherwise(0.0)
    kind = F.when(disclosure >= remove_at, KINDS.index("removed")).when(
        disclosure >= generalise_at, KINDS.index("generalised")
    )
    return (
        pairs.withColumn("salt", F.pmod(F.xxhash64("entity"), F.lit(SALTS)).cast("int"))
        .join(common, ["term", "salt"])
        .join(beside, "entity")
        .select("entity", "term", kind.alias("kind"))
        .where("kind is not null")
    )


def find_disclosures(
    docs: DataFrame,
    reach: int = 60,
    min_contexts: int = 2,
    generalise_at: float = 0.8,
    remove_at: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` and ``spans``, the places of
    personal data and of words that disclose it, as ``kind``, ``start`` and
    ``end`` (characters, end excluded), by kind as in KINDS and start.

    A word is judged by what stands within ``reach`` characters of an entity.
    It must do so in at least ``min_contexts`` different surroundings, so that
    copies of one text prove nothing.  Documents without personal data have no
    spans.  Null texts count as empty; repeated rows get equal spans; an empty
    table gives no rows."""
    known = columns_as(docs, doc_id=id_col, text=text_col).na.fill("", "text")
    own = F.md5(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), "text"))
    marked = known.select("doc_id", "text", own.alias("key"), find_personal_data(F.col("text")).alias("found"))
    near = staged(
        marked.where(F.size("found") > 0).select("key", F.inline(_words_near(F.col("text"), F.col("found"), reach))),
        "disclosure/near",
    )
    telling = telling_words(known, near, min_contexts, generalise_at, remove_at)
    salt = F.pmod(F.xxhash64("key"), F.lit(SALTS)).cast("int")
    added = (
        near.withColumn("salt", salt)
        .join(
            telling.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), ["entity", "term", "salt"]
        )
        .groupBy("key", "start", "end")
        .agg(F.min("kind").alias("kind"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("added"))
    )
    names = F.array(*(F.lit(kind) for kind in KINDS))
    places = F.concat(
        F.transform("found", lambda s: F.struct(s["kind"], s["start"], s["end"])),
        F.coalesce("added", F.array().cast("array<struct<kind:int,start:int,end:int>>")),
    )
    spans = F.transform(
        places, lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    return marked.join(added, "key", "left").select("doc_id", "text", spans.alias("spans"))


def sanitise(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets, or, if it is a
    generalised word, by ``[number]``, ``[name]`` (capitalised) or ``[word]``.
    Spans that overlap leave nothing of what they cover."""

    def label(span: Column, value: Column) -> Column:
        general = F.when(value.rlike("^\\p{N}"), "[number]").when(value.rlike("^\\p{Lu}"), "[name]").otherwise("[word]")
        return F.when(span["kind"] == "generalised", general).otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))

    def rebuild(points: Column, ordered: Column, ends: Column) -> Column:
        def part(span: Column, i: Column) -> Column:
            done = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
            new = F.when(span["end"] > done, label(span, _piece(points, span["start"], span["end"]))).otherwise("")
            return F.concat(_piece(points, done, span["start"]), new)

        rest = _piece(points, F.element_at(ends, -1), F.char_length(text))
        return F.concat(F.array_join(F.transform(ordered, part), ""), rest)

    in_order = F.array_sort(spans, lambda a, b: a["start"] - b["start"])
    replaced = _let(
        F.encode(text, UTF_32),
        lambda points: _let(
            in_order,
            lambda ordered: _let(
                running(F.transform(ordered, lambda s: s["end"]), F.greatest), lambda ends: rebuild(points, ordered, ends)
            ),
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
