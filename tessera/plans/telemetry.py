"""Game telemetry: cleaning, per-player measures and next-goal models.

A frame holds the ball's and six players' positions, velocities and boost as
scalar columns (``ball_pos_x``, ``p3_vel_z``, ``p5_boost``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.geometry import distance3, norm3
from tessera.functions.parsing import EVENT_TIME_PATTERN, coerce_timestamp
from tessera.operators.quality import StageMetrics, drop_duplicate_rows, drop_incomplete_rows

PLAYERS = range(6)
AXES = ("x", "y", "z")
# State columns a model may learn from: ball and player positions, velocities and boost.
FEATURES = ([f"ball_{kind}_{a}" for kind in ("pos", "vel") for a in AXES]
            + [f"p{i}_{kind}_{a}" for i in PLAYERS for kind in ("pos", "vel") for a in AXES]
            + [f"p{i}_boost" for i in PLAYERS])


def clean_frames(frames: DataFrame) -> DataFrame:
    """Keep one copy of repeated rows, drop rows with any NULL or NaN, then convert ``event_time``.

    ``event_time`` text of the form ``yyyy-MM-dd HH:mm:ss[.ffffff]`` becomes that
    wall-clock time; anything else (epoch seconds, garbage) becomes NULL.  A
    frame without an ``event_time`` column is left as it is.
    """
    cleaned = drop_incomplete_rows(drop_duplicate_rows(frames))
    if "event_time" in frames.columns:
        cleaned = cleaned.withColumn("event_time", coerce_timestamp("event_time"))
    return cleaned


def clean_telemetry(frames: DataFrame, out: str, metrics_log: str | None = None,
                    partition_by: str = "game_num", mode: str = "errorifexists") -> list[tuple]:
    """Clean frames, store them as Parquet by game and record stage metrics.

    Row counts after loading and after cleaning are observed during the write
    itself (no extra pass); with ``metrics_log`` they are appended there as
    ``(job, stage, recorded_at, row_count, column_count)``.  Returns those rows.
    """
    metrics = StageMetrics("clean_telemetry")
    loaded = metrics.track(frames, "load")
    cleaned = metrics.track(clean_frames(loaded), "clean")
    cleaned.write.mode(mode).partitionBy(partition_by).parquet(out)
    if metrics_log:
        metrics.append_to(frames.sparkSession, metrics_log)
    return metrics.rows()


def _players(frames: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per frame and player, with the player's columns renamed by ``columns`` (``{i}`` = player)."""
    entries = [F.struct(F.lit(i).alias("player"),
                        *[F.col(src.format(i=i)).alias(name) for name, src in columns.items()])
               for i in PLAYERS]
    return frames.select("*", F.inline(F.array(*entries)))


def mean_player_speed(frames: DataFrame) -> DataFrame:
    """Mean speed (length of the velocity vector) of each player in each game, with the frame count."""
    per_player = _players(frames.select("game_num", *[f"p{i}_vel_{a}" for i in PLAYERS for a in AXES]),
                          {"vx": "p{i}_vel_x", "vy": "p{i}_vel_y", "vz": "p{i}_vel_z"})
    speed = norm3(F.col("vx"), F.col("vy"), F.col("vz"))
    return per_player.groupBy("game_num", "player").agg(
        F.avg(speed).alias("mean_speed"), F.count(F.lit(1)).alias("frames"))


def team_speed(frames: DataFrame) -> DataFrame:
    """Mean player speed of each team (players 0-2 are team 0, 3-5 team 1) in each game."""
    per_player = _players(frames.select("game_num", *[f"p{i}_vel_{a}" for i in PLAYERS for a in AXES]),
                          {"vx": "p{i}_vel_x", "vy": "p{i}_vel_y", "vz": "p{i}_vel_z"})
    speed = norm3(F.col("vx"), F.col("vy"), F.col("vz"))
    team = F.when(F.col("player") < 3, 0).otherwise(1)
    return per_player.groupBy("game_num", team.alias("team")).agg(
        F.avg(speed).alias("mean_speed"), F.count(F.lit(1)).alias("player_frames"))


def player_ball_distance(frames: DataFrame) -> DataFrame:
    """Distance from each player to the ball in every frame."""
    cols = ["game_num", "event_id", *[f"ball_pos_{a}" for a in AXES],
            *[f"p{i}_pos_{a}" for i in PLAYERS for a in AXES]]
    per_player = _players(frames.select(*cols),
                          {"px": "p{i}_pos_x", "py": "p{i}_pos_y", "pz": "p{i}_pos_z"})
    ball = (F.col("ball_pos_x"), F.col("ball_pos_y"), F.col("ball_pos_z"))
    return per_player.select("game_num", "event_id", "player",
                             distance3((F.col("px"), F.col("py"), F.col("pz")), ball).alias("distance"))


def player_game_stats(frames: DataFrame, bucket: int = 10_000) -> DataFrame:
    """Frames on the ball, passes, losses and boost used of each player in each game.

    The player nearest to the ball holds it, on a tie the one with the lowest number.  A pass leaves the ball with
    another player of the team in the game's next frame, a loss with the other team.  Frames are put in order
    inside ranges of ``bucket`` event numbers; the first frame of each range is handed to the range before it.
    """
    ball, range_of = [F.col(f"ball_pos_{a}") for a in AXES], ["game_num", "_range"]
    away = F.array(*[distance3(tuple(F.col(f"p{i}_pos_{a}") for a in AXES), ball) for i in PLAYERS])
    state = F.struct((F.array_position(away, F.array_min(away)) - 1).cast("int").alias("holder"),
                     F.array(*[F.col(f"p{i}_boost") for i in PLAYERS]).alias("boost"))
    states = frames.select("game_num", "event_id", F.floor(F.col("event_id") / bucket).alias("_range"), state.alias("now"))
    firsts = states.groupBy(*range_of).agg(F.min_by("now", "event_id").alias("_first"))
    after = firsts.select(*range_of, F.lead("_first").over(Window.partitionBy("game_num").orderBy("_range")).alias("_after"))
    within = F.lead("now").over(Window.partitionBy(*range_of).orderBy("event_id"))
    steps = states.withColumn("_within", within).join(after, range_of).withColumn("next", F.coalesce("_within", "_after"))
    each = steps.select("game_num", "now", "next", F.explode(F.array(*map(F.lit, PLAYERS))).alias("player"))
    holds, then = F.col("now.holder") == F.col("player"), F.col("next.holder")
    same_team = (then < 3) == (F.col("player") < 3)
    drop = F.get("now.boost", F.col("player")) - F.get("next.boost", F.col("player"))
    return each.groupBy("game_num", "player").agg(
        F.count_if(holds).alias("frames_on_ball"), F.count_if(holds & same_team & (then != F.col("player"))).alias("passes"),
        F.count_if(holds & ~same_team).alias("losses"),
        F.coalesce(F.sum(F.greatest(drop, F.lit(0))), F.lit(0)).cast("double").alias("boost_used"))


def split_holdout(frames: DataFrame, every: int = 5) -> tuple[DataFrame, DataFrame]:
    """Training rows (``event_id % every != 0``) and hold-out rows (``event_id % every == 0``)."""
    held = (F.col("event_id") % every) == 0
    return frames.where(~held), frames.where(held)


def _assembled(frames: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(frames)


def next_goal_team_model(frames: DataFrame, seed: int = 7) -> DataFrame:
    """Train a gradient-boosted tree model of the team that scores next and score the hold-out.

    Features are the ball's and players' positions, velocities and boost only.
    Returns ``game_num, event_id, team_scoring_next, p_team1`` for hold-out frames.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import vector_to_array

    train, test = split_holdout(frames)
    model = GBTClassifier(featuresCol="features", labelCol="team_scoring_next",
                          maxIter=40, maxDepth=4, stepSize=0.1, seed=seed).fit(_assembled(train))
    scored = model.transform(_assembled(test))
    return scored.select("game_num", "event_id", "team_scoring_next",
                         vector_to_array("probability")[1].alias("p_team1"))


def next_scorer_model(frames: DataFrame, seed: int = 7) -> DataFrame:
    """Train a random-forest model of the player (0-5) who scores next and score the hold-out.

    Returns ``game_num, event_id, player_scoring_next`` (as given),
    ``predicted_player`` and ``p_predicted``, the model's probability for it.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import vector_to_array

    train, test = split_holdout(frames)
    model = RandomForestClassifier(featuresCol="features", labelCol="player_scoring_next",
                                   numTrees=60, maxDepth=8, seed=seed).fit(_assembled(train))
    scored = model.transform(_assembled(test))
    probs = vector_to_array("probability")
    return scored.select("game_num", "event_id", "player_scoring_next",
                         F.col("prediction").cast("int").alias("predicted_player"),
                         F.array_max(probs).alias("p_predicted"))


def roc_auc(scored: DataFrame, label: str, score: str) -> float:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                         metricName="areaUnderROC").evaluate(
        scored.withColumn(label, F.col(label).cast("double")))


def _clean_frames_sql() -> str:
    doubles = FEATURES
    present = " AND ".join([f"{c} IS NOT NULL" for c in ["game_num", "event_id", "event_time",
                                                        *doubles, "player_scoring_next",
                                                        "team_scoring_next"]])
    numbers = " AND ".join([f"NOT isnan({c})" for c in doubles])
    return f"""
WITH d AS (SELECT DISTINCT * FROM telemetry_frames),
clean AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(event_time, '{EVENT_TIME_PATTERN[1:-2]}')
                         THEN TRY_CAST(event_time AS TIMESTAMP) END AS event_time)
  FROM d WHERE {present} AND {numbers}
)
"""


CLEAN_TELEMETRY_SQL = _clean_frames_sql() + "SELECT * FROM clean"

MEAN_PLAYER_SPEED_SQL = _clean_frames_sql() + "SELECT game_num, player, avg(speed) AS mean_speed, count(*) AS frames FROM (" + \
    " UNION ALL ".join(
        f"SELECT game_num, {i} AS player, sqrt(p{i}_vel_x*p{i}_vel_x + p{i}_vel_y*p{i}_vel_y + p{i}_vel_z*p{i}_vel_z) AS speed FROM clean"
        for i in PLAYERS) + ") GROUP BY game_num, player"

TEAM_SPEED_SQL = _clean_frames_sql() + "SELECT game_num, CASE WHEN player < 3 THEN 0 ELSE 1 END AS team, avg(speed) AS mean_speed, count(*) AS player_frames FROM (" + \
    " UNION ALL ".join(
        f"SELECT game_num, {i} AS player, sqrt(p{i}_vel_x*p{i}_vel_x + p{i}_vel_y*p{i}_vel_y + p{i}_vel_z*p{i}_vel_z) AS speed FROM clean"
        for i in PLAYERS) + ") GROUP BY 1, 2"

PLAYER_BALL_DISTANCE_SQL = _clean_frames_sql() + " UNION ALL ".join(
    f"SELECT game_num, event_id, {i} AS player, sqrt((p{i}_pos_x - ball_pos_x)*(p{i}_pos_x - ball_pos_x)"
    f" + (p{i}_pos_y - ball_pos_y)*(p{i}_pos_y - ball_pos_y) + (p{i}_pos_z - ball_pos_z)*(p{i}_pos_z - ball_pos_z)) AS distance FROM clean"
    for i in PLAYERS)

_FRAME_COLUMNS = ("(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns "
                  "WHERE table_name = 'telemetry_frames')")

TELEMETRY_STAGE_METRICS_SQL = _clean_frames_sql() + f"""
SELECT 'load' AS stage, (SELECT count(*) FROM telemetry_frames) AS row_count, {_FRAME_COLUMNS} AS column_count
UNION ALL
SELECT 'clean', (SELECT count(*) FROM clean), {_FRAME_COLUMNS}
"""

PLAYER_GAME_STATS_SQL = _clean_frames_sql() + """, away AS (
""" + PLAYER_BALL_DISTANCE_SQL.removeprefix(_clean_frames_sql()) + """
), holders AS (SELECT game_num, event_id, arg_min(player, (distance, player)) AS holder FROM away GROUP BY ALL
), boosts AS (
""" + " UNION ALL ".join(f"SELECT game_num, event_id, {i} AS player, p{i}_boost AS boost FROM clean" for i in PLAYERS) + """
), steps AS (
  SELECT game_num, player, boost, holder, lead(holder) OVER w AS next_holder, lead(boost) OVER w AS next_boost
  FROM boosts JOIN holders USING (game_num, event_id) WINDOW w AS (PARTITION BY game_num, player ORDER BY event_id)
)
SELECT game_num, player, count(*) FILTER (WHERE holder = player) AS frames_on_ball,
       count(*) FILTER (WHERE holder = player AND next_holder <> player AND next_holder // 3 = player // 3) AS passes,
       count(*) FILTER (WHERE holder = player AND next_holder // 3 <> player // 3) AS losses,
       coalesce(sum(greatest(boost - next_boost, 0)) FILTER (WHERE next_boost IS NOT NULL), 0) AS boost_used
FROM steps GROUP BY game_num, player
"""
