"""Loading the catalogue from whatever is stored, and outputs that appear together."""

import pytest

from recengine.plans import content
from recengine.sources import schemas, sinks
from tests.oracle import data_dir


COLUMNS = [(c, "bigint" if c == "movieId" else "string") for c in schemas.ENRICHED_CATALOG_SCHEMA.names]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_catalog_without_enriched_one(spark, folder, tmp_path):
    """The plain catalogue serves, with genre text but without tags, and nothing is written."""
    got = content.read_catalog(spark, str(tmp_path / "none"), folder)
    plain = {r["movieId"]: r for r in content.inputs.clean_catalog(spark, folder, False).collect()}
    rows = got.collect()
    assert got.dtypes == COLUMNS and len(rows) == len(plain)
    for r in rows:
        assert (r["title"], r["genres"]) == (plain[r["movieId"]]["title"], plain[r["movieId"]]["genres"])
        assert r["genres_clean"] == (r["genres"] or "").replace("|", " ")
        assert r["tags_text"] == "" and r["features"] == r["genres_clean"].strip()
    assert not list(tmp_path.iterdir())


def test_no_catalog_at_all(spark, tmp_path):
    got = content.read_catalog(spark, str(tmp_path), str(tmp_path))
    assert got.dtypes == COLUMNS and got.count() == 0


def test_stored_catalog_with_missing_columns_and_nulls(spark, tmp_path):
    root = str(tmp_path)
    sinks.publish(spark.createDataFrame([(1, "A", "x|y"), (2, "B", None)], "movieId long, title string, genres string"),
                  root, "movies_enriched")
    assert _rows(content.read_catalog(spark, root)) == [(1, "A", "x|y", "x y", "", "x y"), (2, "B", None, "", "", "")]
    sinks.publish(spark.createDataFrame([(3, None, "x", None, "  x t\u00a0")],
                                        "movieId long, title string, genres string, tags_text string, features string"),
                  root, "movies_enriched")
    assert _rows(content.read_catalog(spark, root)) == [(3, None, "x", "x", "", "x t")]
