"""Hashed genre features against a pure-Python MurmurHash3 reference."""

import math

import pytest

from recengine.plans import content
from tests.oracle import assert_same_rows, data_dir, duck

MASK = 0xFFFFFFFF


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, as a signed int."""
    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & MASK

    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = rotl((k * c1) & MASK, 15) * c2 & MASK
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & MASK
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k ^= b << (8 * i)
    if tail:
        h ^= rotl((k * c1) & MASK, 15) * c2 & MASK
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & MASK
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(term: str) -> int:
    return murmur3_x86_32(term.encode("utf-8")) % 20


def test_known_hash_values():
    # Published test vectors of MurmurHash3 x86_32.
    assert murmur3_x86_32(b"", 0) == 0
    assert murmur3_x86_32(b"", 1) & MASK == 0x514E28B7
    assert murmur3_x86_32(b"hello", 0) & MASK == 0x248BFA47


HASHED_TF_SQL = """
WITH cat AS ({catalog}),
t AS (SELECT movieId, unnest(string_split(genres, '|')) AS term FROM cat WHERE genres IS NOT NULL)
SELECT movieId, bucket(term) AS bucket, count(*)::DOUBLE AS tf FROM t GROUP BY ALL"""

CATALOG_SQL = """SELECT movieId, title, genres FROM (
  SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY title, genres NULLS LAST) AS k
  FROM movie_catalog WHERE movieId IS NOT NULL AND title IS NOT NULL) x WHERE k = 1"""

VECTORS_SQL = """
WITH cat AS ({catalog}),
tf AS ({tf}),
idf AS (SELECT b.bucket, ln(((SELECT count(*) FROM cat) + 1) / (coalesce(d.df, 0) + 1)) AS idf
        FROM range(20) b(bucket) LEFT JOIN (SELECT bucket, count(*) AS df FROM tf GROUP BY bucket) d
        ON b.bucket = d.bucket),
raw AS (SELECT tf.movieId, tf.bucket, tf.tf * idf.idf AS raw FROM tf JOIN idf USING (bucket)),
v AS (SELECT movieId, bucket, raw / sqrt(sum(raw * raw) OVER (PARTITION BY movieId)) AS weight FROM raw)
SELECT * FROM v WHERE weight IS NOT NULL AND NOT isnan(weight) AND weight <> 0"""

SIMILAR_SQL = """
WITH cat AS ({catalog}), v AS ({vectors}),
pairs AS (SELECT a.movieId, b.movieId AS other FROM cat a JOIN cat b ON a.movieId <> b.movieId),
s AS (SELECT p.movieId, p.other,
             coalesce((SELECT sum(x.weight * y.weight) FROM v x JOIN v y ON x.bucket = y.bucket
                       WHERE x.movieId = p.movieId AND y.movieId = p.other), 0.0) AS sim
      FROM pairs p)
SELECT movieId, rank::INT AS rank, other AS similar_movieId, sim AS similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY round(sim, 4) DESC, other) AS rank FROM s) x
WHERE rank <= 5"""


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duck(folder)
    c.create_function("bucket", bucket, ["VARCHAR"], "INTEGER")
    return c


def _tf_sql():
    return HASHED_TF_SQL.format(catalog=CATALOG_SQL)


def test_hashed_genre_tf(spark, folder, con):
    assert_same_rows(content.hashed_genre_tf(spark, folder), con, _tf_sql())


def test_genre_idf_weights(spark, folder, con):
    rows = {r["bucket"]: r for r in content.genre_idf_weights(spark, folder).collect()}
    assert sorted(rows) == list(range(20))
    m = con.execute(f"SELECT count(*) FROM ({CATALOG_SQL})").fetchone()[0]
    dfs = dict(con.execute(f"SELECT bucket, count(*) FROM ({_tf_sql()}) GROUP BY bucket").fetchall())
    for b, r in rows.items():
        assert r["df"] == dfs.get(b, 0)
        assert math.isclose(r["idf"], math.log((m + 1) / (dfs.get(b, 0) + 1)), rel_tol=1e-12)


def _vectors_sql():
    tf = """SELECT movieId, bucket(term) AS bucket, count(*)::DOUBLE AS tf FROM (
      SELECT movieId, unnest(string_split(genres, '|')) AS term FROM cat WHERE genres IS NOT NULL) t
    GROUP BY ALL"""
    return VECTORS_SQL.format(catalog=CATALOG_SQL, tf=tf)


def test_genre_tfidf_vectors(spark, folder, con):
    assert_same_rows(content.genre_tfidf_vectors(spark, folder), con, _vectors_sql())


def test_similar_movies_by_genre(spark, folder, con):
    vectors = _vectors_sql().replace("WITH cat AS (" + CATALOG_SQL + "),", "WITH", 1)
    sql = SIMILAR_SQL.format(catalog=CATALOG_SQL, vectors=vectors)
    assert_same_rows(content.similar_movies_by_genre(spark, folder), con, sql)
