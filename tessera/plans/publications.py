"""Bibliography questions over publication records (one row per publication and author).

``inproceedings``, ``articles`` and ``proceedings`` are the records of one
``pub_type``; repeated rows count each time, as in the source tables.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import decade
from tessera.functions.text import lower_contains
from tessera.session import run_dir, stored

# Venue name patterns (SQL LIKE, case-sensitive): SIGMOD venues, 'P' + three characters + 'VLDB', any P..VLDB title.
SIGMOD_PATTERN = "%SIGMOD%"
PVLDB_PATTERN = "%P___VLDB%"
TITLE_VLDB_PATTERN = "%P%VLDB%"


def of_type(records: DataFrame, pub_type: str) -> DataFrame:
    """Records of one publication type."""
    return records.where(F.col("pub_type") == pub_type)


def _prolific_groups(records: DataFrame, year: str, at_least: int) -> DataFrame:
    papers = of_type(records, "inproceedings").where(F.col("year") == year)
    return (papers.groupBy("booktitle").agg(F.count(F.lit(1)).alias("total_papers"))
            .where(F.col("total_papers") >= at_least))


def prolific_conferences(records: DataFrame, year: str = "2018", at_least: int = 200) -> DataFrame:
    """Conferences with at least ``at_least`` papers in ``year``, labelled with that year's decade.

    The year filter comes before the count, so ``total_papers`` is the count of
    that one year (the decade label is the year's decade).
    """
    return _prolific_groups(records, year, at_least).select(
        "booktitle", decade(F.lit(year)).alias("decade"), "total_papers")


def conference_year_totals(records: DataFrame, year: str = "2018", at_least: int = 200) -> DataFrame:
    """The prolific conferences' ``(booktitle, year, total_papers)``; a NULL booktitle gives no row."""
    return (_prolific_groups(records, year, at_least)
            .where(F.col("booktitle").isNotNull())
            .select("booktitle", F.lit(year).alias("year"), "total_papers"))


def venue_search(records: DataFrame) -> DataFrame:
    """Records matching the three venue patterns, tagged with the pattern.

    Papers whose booktitle matches ``%SIGMOD%`` or ``%P___VLDB%`` and articles
    whose title matches ``%P%VLDB%``; a row matching two patterns appears under each.
    """
    cols = ["pub_key", "pub_type", "author", "title", "booktitle", "journal", "year"]
    papers = of_type(records, "inproceedings")
    articles = of_type(records, "article")
    return (papers.where(F.col("booktitle").like(SIGMOD_PATTERN))
            .select(F.lit(SIGMOD_PATTERN).alias("pattern"), *cols)
            .unionByName(papers.where(F.col("booktitle").like(PVLDB_PATTERN))
                         .select(F.lit(PVLDB_PATTERN).alias("pattern"), *cols))
            .unionByName(articles.where(F.col("title").like(TITLE_VLDB_PATTERN))
                         .select(F.lit(TITLE_VLDB_PATTERN).alias("pattern"), *cols)))


def dual_venue_authors(records: DataFrame, a: str = PVLDB_PATTERN, b: str = SIGMOD_PATTERN,
                       at_least: int = 10) -> DataFrame:
    """Authors (NULL is one author) with at least ``at_least`` papers under each of two venue patterns."""
    papers = of_type(records, "inproceedings")
    counts = papers.groupBy("author").agg(
        F.count_if(F.col("booktitle").like(a)).alias("pvldb_papers"),
        F.count_if(F.col("booktitle").like(b)).alias("sigmod_papers"))
    return counts.where((F.col("pvldb_papers") >= at_least) & (F.col("sigmod_papers") >= at_least))


def papers_per_decade(records: DataFrame, before: int = 2019) -> DataFrame:
    """Conference papers per decade, for every decade below ``before`` (no lower bound)."""
    papers = of_type(records, "inproceedings").select(decade("year").alias("decade"))
    return (papers.where(F.col("decade") < before)
            .groupBy("decade").agg(F.count(F.lit(1)).alias("total_publications")))


def papers_per_decade_between(records: DataFrame, lo: int = 1970, hi: int = 2019) -> DataFrame:
    """Conference papers per decade, keeping decades between ``lo`` and ``hi`` inclusive."""
    papers = of_type(records, "inproceedings").select(decade("year").alias("decade"))
    return (papers.where(F.col("decade").between(lo, hi))
            .groupBy("decade").agg(F.count(F.lit(1)).alias("total_publications")))


def top_data_authors(records: DataFrame, word: str = "data", k: int = 10) -> DataFrame:
    """The ``k`` non-NULL authors with most articles whose title contains ``word`` in any case."""
    hits = (of_type(records, "article")
            .where(F.col("author").isNotNull() & lower_contains("title", word)))
    counts = hits.groupBy("author").agg(F.count(F.lit(1)).alias("publication_count"))
    return counts.orderBy(F.col("publication_count").desc(), F.col("author").asc()).limit(k)


def large_conferences(records: DataFrame, over: int = 100) -> DataFrame:
    """Venues whose papers joined to their proceedings on booktitle give more than ``over`` pairs.

    Both sides are counted per booktitle before the join, so the join is one
    row per venue on each side rather than papers times proceedings.
    """
    papers = (of_type(records, "inproceedings").where(F.col("booktitle").isNotNull())
              .groupBy("booktitle").agg(F.count(F.lit(1)).alias("_i")))
    procs = (of_type(records, "proceedings").where(F.col("booktitle").isNotNull())
             .groupBy("booktitle").agg(F.count(F.lit(1)).alias("_p")))
    joined = papers.join(procs, on="booktitle", how="inner")
    return (joined.select(F.col("booktitle").alias("conference"),
                          (F.col("_i") * F.col("_p")).alias("paper_count"))
            .where(F.col("paper_count") > over))


def collaboration_distances(records: DataFrame, start: str | None = None) -> DataFrame:
    """``author, distance``: the fewest co-author steps from ``start`` to every author, NULL where none lead.

    ``start`` is by default the author with the most publications, on a tie the first one.  Each step goes from the
    authors found last to their publications and on to the authors of these, so no pairs of co-authors are made.
    Every step is stored; the loop ends with the first that finds nobody new.
    """
    spark = records.sparkSession
    wrote = stored(records.where("author IS NOT NULL").select("author", "pub_key").distinct(), "authorship")
    if start is None:
        most = wrote.groupBy("author").agg(F.count("pub_key").alias("n")).orderBy(F.desc("n"), "author").first()
        start = most and most["author"]
    root, schema = run_dir(spark, "collaboration_distances"), "author STRING, distance INT"
    wrote.where(F.col("author") == F.lit(start)).select("author").distinct().write.parquet(f"{root}/distance=0")
    for step in itertools.count(1):
        found = spark.read.schema(schema).parquet(root)
        papers = wrote.join(found.where(F.col("distance") == step - 1), "author", "left_semi").select("pub_key").distinct()
        new = wrote.join(papers, "pub_key", "left_semi").select("author").distinct().join(found, "author", "left_anti")
        new.write.parquet(f"{root}/distance={step}")
        if spark.read.schema("author STRING").parquet(f"{root}/distance={step}").isEmpty():
            break
    return wrote.select("author").distinct().join(spark.read.schema(schema).parquet(root), "author", "left")


_INPROC = "(SELECT * FROM bib_records WHERE pub_type = 'inproceedings')"
_DECADE = "(TRY_CAST(trim(year) AS INTEGER) // 10) * 10"

PROLIFIC_CONFERENCES_SQL = f"""
SELECT booktitle, 2010 AS decade, count(*) AS total_papers FROM {_INPROC}
WHERE year = '2018' GROUP BY booktitle HAVING count(*) >= 200
"""

CONFERENCE_YEAR_TOTALS_SQL = f"""
SELECT DISTINCT booktitle, '2018' AS year, count(*) AS total_papers FROM {_INPROC}
WHERE year = '2018' AND booktitle IS NOT NULL GROUP BY booktitle HAVING count(*) >= 200
"""

VENUE_SEARCH_SQL = f"""
SELECT '%SIGMOD%' AS pattern, pub_key, pub_type, author, title, booktitle, journal, year
FROM {_INPROC} WHERE booktitle LIKE '%SIGMOD%'
UNION ALL
SELECT '%P___VLDB%', pub_key, pub_type, author, title, booktitle, journal, year
FROM {_INPROC} WHERE booktitle LIKE '%P___VLDB%'
UNION ALL
SELECT '%P%VLDB%', pub_key, pub_type, author, title, booktitle, journal, year
FROM bib_records WHERE pub_type = 'article' AND title LIKE '%P%VLDB%'
"""

DUAL_VENUE_AUTHORS_SQL = f"""
SELECT author, count(*) FILTER (WHERE booktitle LIKE '%P___VLDB%') AS pvldb_papers,
       count(*) FILTER (WHERE booktitle LIKE '%SIGMOD%') AS sigmod_papers
FROM {_INPROC} GROUP BY author
HAVING count(*) FILTER (WHERE booktitle LIKE '%P___VLDB%') >= 10
   AND count(*) FILTER (WHERE booktitle LIKE '%SIGMOD%') >= 10
"""

PAPERS_PER_DECADE_SQL = f"""
SELECT CAST({_DECADE} AS INTEGER) AS decade, count(*) AS total_publications FROM {_INPROC}
WHERE {_DECADE} < 2019 GROUP BY 1
"""

PAPERS_PER_DECADE_BETWEEN_SQL = f"""
SELECT CAST({_DECADE} AS INTEGER) AS decade, count(*) AS total_publications FROM {_INPROC}
WHERE {_DECADE} BETWEEN 1970 AND 2019 GROUP BY 1
"""

TOP_DATA_AUTHORS_SQL = """
SELECT author, count(*) AS publication_count FROM bib_records
WHERE pub_type = 'article' AND author IS NOT NULL AND contains(lower(title), 'data')
GROUP BY author ORDER BY publication_count DESC, author ASC LIMIT 10
"""

LARGE_CONFERENCES_SQL = f"""
SELECT i.booktitle AS conference, count(*) AS paper_count
FROM {_INPROC} i JOIN (SELECT * FROM bib_records WHERE pub_type = 'proceedings') p
  ON i.booktitle = p.booktitle
GROUP BY i.booktitle HAVING count(*) > 100
"""
