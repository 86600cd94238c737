"""Synthetic test documents: text generated from pseudo-words, and edge-case rows."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.made_up import to_arrow_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti".split(),
    "de": "en ch ei ge sch ung keit ver ü ß ä pf tz ber lich zu".split(),
    "fr": "é le ment que eau ou ai oi eux tre ç è elle ier vi aux".split(),
}
FUNCTION_WORDS = {
    "en": "the of and to a".split(),
    "de": "der die und in den".split(),
    "fr": "de la le et les".split(),
}

# Names that the operators use for intermediate or output columns, plus one that requires quoting.
COLLIDING_COLUMNS = "row key score draw path places parts bytes spans before step node words size tokens count a.b".split()


def prose(seed: object, words: int, lang: str = "en") -> str:
    rng = random.Random(str(seed))

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(FUNCTION_WORDS[lang])
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))

    return " ".join(generate_word() + "." * (i % 11 == 10) for i in range(words))


def lines(seed: object, count: int, lang: str = "en") -> list[str]:
    return [prose((seed, i), 8, lang) for i in range(count)]


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "src0",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text) if text else None,
    }


def make_documents(texts: list[str | None], first: int = 0, **columns) -> list[dict]:
    return [
        make_document(doc_id, text, **columns)
        for doc_id, text in enumerate(texts, first)
    ]


EDGE_CASE_DOCUMENTS = [
    make_document(-1, None),
    make_document(-2, ""),
    make_document(-3, " \t\r\n\x0b\x0c\n"),
    make_document(-4, "One"),
    make_document(
        -5, "ÉCOLE İ ß ǅ 数 \U0001f525 \x00 \x1c   end  <|endoftext|> it's\n\n 12"
    ),
    make_document(-6, prose("unlabelled", 150), None, None),
    make_document(-7, "\n".join(lines("very long", 7000))),
    make_document(-8, "echo " * 600),
    *[make_document(-9, "\n".join(lines("repeated row", 12)))] * 2,
    make_document(-10, prose("one id", 90)),
    make_document(-10, prose("two texts", 90)),
    make_document(None, prose("no id", 90)),
    make_document(None, None, None, None),
    make_document(-(2**63), "1234 ?!"),
    make_document(2**63 - 1, "x" * 3000),
]


def corpus(spark: SparkSession, rows: list[dict], clashing: bool = False) -> DataFrame:
    """Build a documents DataFrame. If `clashing` is set, add `COLLIDING_COLUMNS`, each filled with its own name."""
    table = to_arrow_table(rows, DOCUMENT_SCHEMA)
    for name in COLLIDING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.repeat(name, len(rows)))
    return spark.createDataFrame(table).repartition(3)


def assert_columns_preserved(rows: list[dict], *overwritten: str) -> None:
    assert rows and all(
        row[name] == name
        for row in rows
        for name in COLLIDING_COLUMNS
        if name not in overwritten
    )
