"""A table of fitted models that is updated incrementally as the training window moves, avoiding a full refit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.jobs.forecaster import Forecaster
from demandcast.operators.fitting import (
    STORED_COLUMNS,
    warm_start_models,
    fit_models,
    fit_input_hash,
)
from demandcast.operators.reporting import union_reports
from demandcast.sources.workspace import (
    checkpoint,
    path_exists,
    replacing_folder,
    restore_folder,
)

# The change log is ignored by readers of the model table, and is swapped in together with the models.
_CHANGES_SUBDIR = "_update/changes"


def update_models(
    forecaster: Forecaster, path: str, max_steps: int | None = None
) -> DataFrame:
    """Create or update the model store at ``path`` to match the forecaster's training window.

    Converged models with unchanged inputs are reused; the rest are warm-started and run to convergence
    (``continued``). Newly eligible keys are ``new``, and keys no longer eligible are ``retired`` and deleted.
    ``max_steps`` caps optimizer steps for new keys; models it stops are marked unconverged and resume next update.

    The previous models stay readable until all new ones are written. Returns ``key, change`` for the latest update
    that changed anything, joined to the stored models.
    """
    spark = forecaster.history.warehouse.spark
    fit_args = (forecaster.train, forecaster.holidays, forecaster.config.flexibility)
    restore_folder(spark, path)
    stored_models = forecaster.fit().limit(0)
    if path_exists(spark, path):
        stored_models = union_reports(stored_models, forecaster.load(path))
    previous_models = stored_models.select(
        "key", F.struct(*STORED_COLUMNS).alias("earlier")
    )
    joined = checkpoint(forecaster.packed().join(previous_models, "key", "full"))

    is_new = F.col("earlier").isNull()
    is_eligible = F.col("points").isNotNull()
    is_up_to_date = F.col("earlier.problem").eqNullSafe(
        fit_input_hash(*fit_args)
    ) & F.col("earlier.converged")
    if not (
        path_exists(spark, f"{path}/{_CHANGES_SUBDIR}")
        and joined.filter(~is_up_to_date).isEmpty()
    ):
        models = union_reports(
            joined.filter(is_up_to_date).select("earlier.*"),
            warm_start_models(
                joined.filter(~is_new & is_eligible & ~is_up_to_date), *fit_args
            ).select(*STORED_COLUMNS),
            fit_models(joined.filter(is_new), *fit_args, max_steps).select(
                *STORED_COLUMNS
            ),
        )
        change_type = (
            F.when(is_new, "new").when(is_eligible, "continued").otherwise("retired")
        )
        with replacing_folder(spark, path) as staging_path:
            models.withColumnRenamed(
                "key", forecaster.config.level.code_column
            ).write.parquet(staging_path)
            joined.select("key", change_type.alias("change")).write.parquet(
                f"{staging_path}/{_CHANGES_SUBDIR}"
            )
    return spark.read.parquet(f"{path}/{_CHANGES_SUBDIR}").join(
        forecaster.load(path), "key", "left"
    )
