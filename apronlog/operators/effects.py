"""Additive models over categorical features: a prediction is an intercept plus one effect per grouping.

Effects are fitted one grouping at a time, each on the residuals of the previous ones, and are shrunk
towards zero in small groups. Fitting takes one aggregation per grouping and the model is stored as a
set of tables, so groupings can have arbitrarily high cardinality, such as one group per aircraft.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnull, lit, xxhash64
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from apronlog.operators.skew import salted_join
from apronlog.sources.folders import Folder
from apronlog.sources.logs import read_log, write_and_reload

DEFINITION_FILE = "_model.json"
MAX_BROADCAST_BYTES = 16 * 2**20

_EFFECTS_SCHEMA = StructType(
    [StructField("_group", LongType()), StructField("_effect", DoubleType())]
)


@dataclass(frozen=True)
class Loss:
    """A loss function relating scores to the ``label`` column.

    ``base`` aggregates the optimal constant score, ``correction`` aggregates the optimal update to a
    group's ``_score``, and ``prediction`` converts a score to the label's scale.
    """

    base: Callable[[], Column]
    correction: Callable[[], Column]
    prediction: Callable[[], Column]


def log_loss(prior_stddev: float = 0.5) -> Loss:
    """Return the loss for a boolean label. Scores are log-odds; effects have a normal prior with ``prior_stddev``."""
    prob = "(1 / (1 + exp(-_score)))"
    l2_penalty = 1 / prior_stddev**2
    return Loss(
        base=lambda: expr("ln((count_if(label) + 1) / (count_if(NOT label) + 1))"),
        correction=lambda: expr(
            f"greatest(-2D, least(2D, sum(int(label) - {prob}) / (sum({prob} * (1 - {prob})) + {l2_penalty}D)))"
        ),
        prediction=lambda: expr(prob),
    )


def relative_error(prior_count: float = 4.0) -> Loss:
    """Return the loss for a non-negative label. Effects are multiplicative and median-based, so robust to outliers."""
    return Loss(
        base=lambda: expr("coalesce(percentile_approx(log1p(label), 0.5), 0D)"),
        correction=lambda: expr(
            "aggregate(percentile_approx(log1p(label) - _score, array(0.499, 0.501), 1000), 0D, (a, b) -> a + b / 2)"
            f" * count(*) / (count(*) + {prior_count}D)"
        ),
        prediction=lambda: expr(
            f"expm1(greatest(0D, least(_score, {math.log(2**63)}D)))"
        ),
    )


def fit(
    train_df: DataFrame,
    id_col: str,
    groupings: Sequence[Sequence[str]],
    loss: Loss,
    model: str,
) -> None:
    """Fit a model that predicts ``label`` and save it to the new path ``model``.

    ``train_df`` is scanned once per grouping, so it should be read directly from storage.
    """
    intercept = train_df.agg(loss.base()).first()[0]
    scored = train_df.withColumn("_score", lit(intercept))
    for grouping in groupings:
        effects = scored.groupBy(_group(grouping).alias("_group")).agg(
            loss.correction().alias("_effect")
        )
        write_and_reload(effects, _effects_path(model, grouping))
        scored = _add_effects(scored, id_col, grouping, model)
    definition = {
        "base": intercept,
        "groupings": [list(grouping) for grouping in groupings],
    }
    Folder(train_df.sparkSession, model).write_text(
        DEFINITION_FILE, json.dumps(definition)
    )


def predict(
    rows: DataFrame, id_col: str, loss: Loss, model: str, name: str
) -> DataFrame:
    """Add the saved model's prediction as column ``name``. Groups unseen in training have zero effect."""
    definition = json.loads(Folder(rows.sparkSession, model).read_text(DEFINITION_FILE))
    scored = rows.withColumn("_score", lit(definition["base"]))
    for grouping in definition["groupings"]:
        scored = _add_effects(scored, id_col, grouping, model)
    return scored.withColumn(name, loss.prediction()).drop("_score")


def _group(grouping: Sequence[str]) -> Column:
    """Hash the grouping columns into a fixed-width group id, treating null as a distinct value."""
    return xxhash64(*[part for name in grouping for part in (isnull(name), col(name))])


def _effects_path(model: str, grouping: Sequence[str]) -> str:
    return f"{model}/by-{'-'.join(grouping)}"


def _add_effects(
    scored: DataFrame, id_col: str, grouping: Sequence[str], model: str
) -> DataFrame:
    folder = Folder(scored.sparkSession, _effects_path(model, grouping))
    effects = read_log(scored.sparkSession, folder.path, _EFFECTS_SCHEMA)
    with_group_id = scored.withColumn("_group", _group(grouping))
    if folder.size() <= MAX_BROADCAST_BYTES:
        joined = with_group_id.join(broadcast(effects), "_group", "left")
    else:
        joined = salted_join(with_group_id, effects, ["_group"], [id_col], "left")
    return joined.withColumn("_score", expr("_score + coalesce(_effect, 0D)")).select(
        *scored.columns
    )
