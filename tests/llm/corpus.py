"""Small test corpora. All texts, addresses and labels in these tests are synthetic."""

import random

import duckdb
import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "one",
    "Two  words\n",
    "it's  we'll\t'd 'Re x''s 42's ?'t",
    "tabs\t\tand   blanks \n\n end  ",
    "na\u00efve e\u0301 \u0301 \u039f\u0394\u039f\u03a3 \u0130",
    "\u65e5\u672c\u8a9e\u3000\U0001f600\u00a0x\u2028y\x85z\x1c\x00",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "12345 3.14 \u00bd \u0663",
    "a" * 5_001,
]
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "po"],
    "bb": ["sch", "ung", "ei", "\u00fcr", "tz", "ber"],
    "cc": [
        "\u0434\u0430",
        "\u043d\u0435",
        "\u0442\u043e",
        "\u043a\u0438",
        "\u0440\u0443",
    ],
}


def words(num_words, seed, lang="aa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words, seed, lang="aa"):
    return " ".join(words(num_words, seed, lang))


def documents(spark, rows):
    """Create a DataFrame from texts (IDs start at 0) or from (doc_id, text, lang, source) tuples.

    Tuples may omit trailing fields.
    """
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in records], DOCUMENT_SCHEMA
        )
    )


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def run_sql(data_dir, table, sql):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(sql).fetchall()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
