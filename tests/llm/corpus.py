"""Small synthetic corpora for the tests."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "en": "th er ing ed ly wh ou sh ea st on ha".split(),
    "de": "sch ein ung keit ch ge ver ü ä tz er en".split(),
    "fr": "eau oi é è que aux ment ai ç elle ou on".split(),
    "es": "ción ñ ll ado os as ez ue rr que ó ra".split(),
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """row key size count kept score shard slot start end words position rank arc node parent
    copies n_words n_hit Secrets ranges before window item_ids lot place removed a.b""".split()


def words(count, seed, language="en"):
    rng = Random(f"{seed}/{language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(count, seed, language="en"):
    return " ".join(words(count, seed, language))


def replace_random_words(text, num_edits, seed):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, tokens = Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.getrandbits(32):x}"
    return " ".join(tokens)


def make_document_rows(texts, **columns):
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows():
    """Build rows with nulls, empty and very long texts, extreme ids, and duplicate ids and rows."""
    duplicate_row = {
        "doc_id": 50,
        "text": prose(60, "twice"),
        "lang": "en",
        "source": "a",
    }
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "?! 42",
        "x",
        "É é 😀 \x00\x1f İK",
        prose(30_000, "long"),
    ]
    return [
        *make_document_rows(texts, lang="en", source="a"),
        duplicate_row,
        duplicate_row,
        {**duplicate_row, "text": prose(70, "same id"), "source": None},
        {**duplicate_row, "doc_id": None, "text": prose(80, "no id"), "lang": None},
        {
            **duplicate_row,
            "doc_id": -(2**63),
            "text": prose(45, "low", "de"),
            "lang": "de",
            "source": "B",
        },
        {
            **duplicate_row,
            "doc_id": 2**63 - 1,
            "text": prose(45, "high", "de"),
            "lang": "de",
            "source": "",
        },
        dict.fromkeys(SCHEMA.names),
    ]


def make_arrow_table(rows, clashing=False):
    table = pa.Table.from_pylist(rows, SCHEMA)
    for name in CONFLICTING_COLUMNS if clashing else []:
        table = table.append_column(
            name, pa.array([f"own {name}"] * len(rows), pa.string())
        )
    return table


def make_documents_df(spark, rows, clashing=False):
    return spark.createDataFrame(make_arrow_table(rows, clashing))


def write_corpus(folder, rows, benchmark_items=(), clashing=False):
    """Write the documents and ``(item_id, text)`` benchmark items, and return the folder path."""
    pq.write_table(make_arrow_table(rows, clashing), folder / "documents.parquet")
    benchmark = [
        {"item_id": item_id, "text": text} for item_id, text in benchmark_items
    ]
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    pq.write_table(
        pa.Table.from_pylist(benchmark, schema), folder / "benchmark.parquet"
    )
    return str(folder)


def read_sample_rows(folder):
    return pq.read_table(f"{folder}/documents.parquet").to_pylist()


def assert_other_columns_preserved(row, *added_columns):
    assert all(
        row[name] == f"own {name}"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in added_columns
    )
    assert len({name.lower() for name in row.__fields__}) == len(row)
