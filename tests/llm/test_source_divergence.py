"""Source divergence against SQL over the same documents."""

import duckdb
import pandas as pd
import pytest
from sql_compare import rows_of, sql_rows

from amplicount.llm import queries, source_divergence


def test_matches_sql(spark, sf01):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf01}/documents.parquet')")
    cols, got = rows_of(queries.compare_sources(spark, sf01))
    assert got == sql_rows(con, source_divergence.SOURCE_DIVERGENCE_SQL, cols)


@pytest.mark.parametrize("rows", [0, 200])
def test_odd_rows(spark, rows):
    # Copies within and across sources, nulls, a language without kept terms, and a long text.
    common = [(None if i % 7 == 0 else "en", f"s{i % 5}", ["The Été the", "the other", "alone x", None, ""][i % 5 if i % 3 else 0]) for i in range(rows)]
    own = [("de", "s1", "selten"), ("de", None, None), ("de", "s2", "K2K É" * 50_000)] if rows else []
    documents = pd.DataFrame([(*r, "clash") for r in common + own], columns=["lang", "source", "text", "term"], dtype=object)
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (lang VARCHAR, source VARCHAR, text VARCHAR, term VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", [*documents.itertuples(index=False, name=None)] or [[None] * 4])
    if not rows:
        con.execute("DELETE FROM documents")
    docs = spark.createDataFrame([*documents.itertuples(index=False, name=None)], "lang string, source string, text string, term string")
    cols, got = rows_of(source_divergence.divergence(docs.repartition(3)))
    assert got == sql_rows(con, source_divergence.SOURCE_DIVERGENCE_SQL, cols)
    assert bool(got) == bool(rows)
