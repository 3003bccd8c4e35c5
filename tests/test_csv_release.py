"""CSV releases come back unchanged, and bad lines do not stop a load."""

import csv

from recengine.plans.csv_release import all_rows, import_release
from recengine.sources import sinks

# Made up for the test: texts that CSV readers tend to change.
TEXTS = ["", None, "NA", "null", " both ends ", "\ttab", 'a "quoted", word', '"', '""', '"starts', "ends\\", "\\\"", "C:\\new", ",",
         "two\nlines", "\n", "old\r\nlines", "carriage\rreturn", "#no comment", "Ωμέγα", "日本", "🎬 film", "\u00a0", "'", "a;b|c"]


def write_release(folder, ratings, movies, tags):
    """Python's own writer, with null as an empty field and '' in quotes."""
    def field(v):
        if v is None:
            return ""
        if isinstance(v, str) and (not v or any(c in v for c in '",\n\r')):
            return '"' + v.replace('"', '""') + '"'
        return str(v)

    folder.mkdir(exist_ok=True)
    for name, header, rows in (("ratings", "userId,movieId,rating,timestamp", ratings), ("movies", "movieId,title,genres", movies),
                               ("tags", "userId,movieId,tag,timestamp", tags)):
        lines = [header, *[r if isinstance(r, str) else ",".join(map(field, r)) for r in rows]]
        (folder / f"{name}.csv").write_bytes(("\n".join(lines) + "\n").encode())


def test_every_value_comes_back(spark, tmp_path):
    ratings = [(1, 2, 3.5, 10), (1, 2, 3.5, 10), (None, 2, -1.0, 11), (3, None, None, 12)]
    movies = [(i, t, u) for i, (t, u) in enumerate(zip(TEXTS, reversed(TEXTS)))]
    tags = [(i, 5, t, 9) for i, t in enumerate(TEXTS)]
    write_release(tmp_path / "in", ratings, movies, tags)
    with open(tmp_path / "in" / "tags.csv", newline="", encoding="utf-8") as f:  # the file is what other readers expect
        assert [r[2] for r in csv.reader(f)][1:] == [t or "" for t in TEXTS]
    stored = import_release(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    got = {name: [tuple(r) for r in df.collect()] for name, df in stored.items()}
    assert sorted(got["ratings"], key=str) == sorted(ratings, key=str)
    assert sorted(got["movies"]) == movies
    assert sorted(got["tags"]) == tags
    rows = all_rows(stored)
    assert rows.columns == ["source", "userId", "movieId", "rating", "title", "genres", "tag", "timestamp"]
    assert rows.count() == len(ratings) + len(movies) + len(tags)


def test_bad_lines_are_set_aside_whole(spark, tmp_path):
    bad = ["7,8", "7,8,4.0,9,10", "seven,8,4.0,9", '7,8,"four, or so",9']
    write_release(tmp_path / "in", [(1, 2, 4.0, 3), *bad, (4, 5, 1.0, 6)], [], [])
    out = str(tmp_path / "out")
    stored = import_release(spark, str(tmp_path / "in"), out)
    assert sorted(r.userId for r in stored["ratings"].collect()) == [1, 4]
    aside = spark.read.parquet(sinks.latest_version(spark, out, "release_ratings_unreadable"))
    assert sorted(r.unreadable_line for r in aside.collect()) == sorted(bad)
    assert stored["movies"].count() == stored["tags"].count() == 0
