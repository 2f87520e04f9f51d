"""Forum activity: answers per question and calendar month, and how long askers wait."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.explore import exact_median
from tessera.operators.timeseries import epoch_micros
from tessera.session import stored

HOUR = 3_600_000_000  # microseconds


def answers_per_month(posts: DataFrame) -> DataFrame:
    """Answers of each question per calendar month (1-12, years merged), with the question's date and title.

    Answers are counted per ``(parent_id, month)`` before the join, so the join
    sees one row per question and month and a question that draws a large share
    of all answers is combined map-side.  Answers to missing questions and
    questions without answers give no row.
    """
    answers = (posts.where(F.col("post_type") == "answer")
               .groupBy(F.col("parent_id").alias("question_id"),
                        F.month("creation_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("cnt")))
    questions = posts.where(F.col("post_type") == "question").select(
        F.col("post_id").alias("question_id"), "creation_date", "title")
    return (answers.join(questions, on="question_id", how="inner")
            .select("question_id", "creation_date", "title", "month", "cnt"))


def first_answer_times(posts: DataFrame) -> DataFrame:
    """For each tag the questions, those with an answer, and the median hours to the first answer.

    Repeated posts count once.  An answer dated before its question is none.
    """
    questions = (posts.where("post_type = 'question'").select("post_id", "creation_date", "tags").distinct()
                 .withColumn("_asked", epoch_micros("creation_date")))
    answers = (posts.where("post_type = 'answer'").select(F.col("parent_id").alias("post_id"), epoch_micros("creation_date").alias("_answered"))
               .distinct())
    first = (questions.join(answers, "post_id").where("_answered >= _asked")
             .groupBy("post_id").agg(F.min(F.col("_answered") - F.col("_asked")).alias("wait")))
    tags = F.array_distinct(F.regexp_extract_all("tags", F.lit("<([^<>]+)>")))
    tagged = questions.select("post_id", F.explode(tags).alias("tag")).join(first, "post_id", "left")
    tagged = stored(tagged, "question_waits")  # read three times below
    counts = tagged.groupBy("tag").agg(F.count("*").alias("questions"), F.count("wait").alias("answered"))
    medians = exact_median(tagged, ["tag"], "wait", HOUR)
    return counts.join(medians, "tag", "left").select("tag", "questions", "answered", (F.col("median") / HOUR).alias("median_hours"))


ANSWERS_PER_MONTH_SQL = """
WITH a AS (
  SELECT parent_id, CAST(month(creation_date) AS INTEGER) AS month, count(*) AS cnt
  FROM posts WHERE post_type = 'answer' GROUP BY 1, 2
)
SELECT q.post_id AS question_id, q.creation_date, q.title, a.month, a.cnt
FROM posts q JOIN a ON q.post_id = a.parent_id
WHERE q.post_type = 'question'
"""

FIRST_ANSWER_TIMES_SQL = """
WITH p AS (SELECT DISTINCT post_id, post_type, parent_id, creation_date, tags FROM posts), waits AS (
  SELECT q.post_id, min(epoch_us(a.creation_date) - epoch_us(q.creation_date)) AS wait
  FROM p q JOIN p a ON a.parent_id = q.post_id
  WHERE q.post_type = 'question' AND a.post_type = 'answer' AND a.creation_date >= q.creation_date GROUP BY 1
), tagged AS (
  SELECT post_id, unnest(list_distinct(regexp_extract_all(tags, '<([^<>]+)>', 1))) AS tag FROM p WHERE post_type = 'question'
)
SELECT tag, count(*) AS questions, count(wait) AS answered, median(wait) / 3600000000 AS median_hours
FROM tagged LEFT JOIN waits USING (post_id) GROUP BY tag
"""
