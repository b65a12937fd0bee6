"""Model registry that tracks which saved pipeline is served under each model name."""

import uuid
from dataclasses import dataclass
from posixpath import join

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.sources import files
from offblock.sources.tables import read_parquet, create_small_table, write_parquet

_SERVING_TYPES = {"model": "string", "release": "string"}


@dataclass(frozen=True)
class ModelRegistry:
    """A single-writer registry of immutable releases, with a `current` file pointing to the active one.

    A release contains a saved pipeline, its promotion decisions and the serving table for all models.
    `current` is replaced atomically as the last step, so a crash mid-publish leaves the previous release active.
    """

    spark: SparkSession
    path: str

    def serving(self) -> DataFrame:
        """Return each `model` name and the `release` that serves it, which is null if none was ever promoted."""
        current_release = files.read_text(self.spark, join(self.path, "current"))
        if current_release is None:
            return create_small_table(self.spark, [], _SERVING_TYPES)
        return read_parquet(self.spark, self._in_release(current_release, "serving"))

    def load(self, model_name: str) -> PipelineModel | None:
        """Load the pipeline served under `model_name`, or return None if none has been promoted."""
        entry = self.serving().filter(F.col("model") == model_name).first()
        return (
            PipelineModel.load(self._in_release(entry["release"], "model"))
            if entry and entry["release"]
            else None
        )

    def publish(
        self, challenger: PipelineModel | None, decisions_df: DataFrame
    ) -> DataFrame:
        """Save the challenger and serve it for each `model` marked `promoted` in `decisions_df`.

        All other models keep their current release. Returns the stored decisions.
        """
        release_id = uuid.uuid4().hex
        if challenger is not None:
            challenger.write().save(self._in_release(release_id, "model"))
        decisions_df = write_parquet(
            decisions_df, self._in_release(release_id, "decisions")
        )
        serving_release = F.when(F.col("promoted"), release_id).otherwise(
            F.col("release")
        )
        serving_df = (
            self.serving()
            .join(decisions_df, "model", "full")
            .select("model", serving_release.alias("release"))
        )
        write_parquet(serving_df, self._in_release(release_id, "serving"))
        files.write_text(self.spark, join(self.path, "current"), release_id)
        return decisions_df

    def _in_release(self, release_id: str, artifact: str) -> str:
        return join(self.path, "releases", release_id, artifact)
