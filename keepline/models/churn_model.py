"""A churn model that can be saved and reloaded to score customers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from keepline.models.inputs import CATEGORIES, CODE_COLUMNS, CategoryCodes
from keepline.models.learners import MODEL_CLASSES, FittedTrees
from keepline.models.margins import build_batch_margin
from keepline.sources.files import Location, UniqueFolder
from keepline.sources.journal import Journal
from keepline.sources.schemas import InputError, require_columns

MANIFESTS = "manifests"


@dataclass(frozen=True)
class ChurnModel:
    """Fitted trees together with the category codes that they were trained on."""

    trees: FittedTrees
    codes: CategoryCodes

    @property
    def name(self) -> str:
        return self.trees.name

    def score(self, features: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the unrounded churn probability to labelled customers without refitting."""
        numeric_cols = [name for name in self.trees.inputs if name not in CODE_COLUMNS]
        require_columns(
            "the table to score", features.columns, [*numeric_cols, *CATEGORIES]
        )
        return self.trees.score(self.codes.encode(features), output_col).select(
            *features.columns, output_col
        )

    def save(self, folder: Location) -> None:
        """Save this model as the folder's latest version. The previous one stays usable until the save completes."""
        version = UniqueFolder(folder, "model")
        self.trees.model.save((version / "trees").path)
        self.codes.table.write.parquet((version / "category_codes").path)
        manifest = {
            "name": self.name,
            "inputs": self.trees.inputs,
            "folder": version.name,
        }
        Journal(folder / MANIFESTS).append(
            manifest | {"in_batches": self.trees.margin is not None}
        )
        folder.mark_finished()

    @staticmethod
    def is_saved(folder: Location) -> bool:
        """Return whether the folder contains a fully saved model."""
        return len(Journal(folder / MANIFESTS)) > 0

    @classmethod
    def load(cls, folder: Location) -> "ChurnModel":
        manifest = Journal(folder / MANIFESTS).latest()
        if manifest is None:
            raise InputError(f"{folder} holds no completely saved model")
        version = folder / manifest["folder"]
        model = MODEL_CLASSES[manifest["name"]].load((version / "trees").path)
        codes = CategoryCodes(
            folder.spark.read.parquet((version / "category_codes").path)
        )
        margin = (
            build_batch_margin(folder.spark, model)
            if manifest.get("in_batches")
            else None
        )
        return cls(
            FittedTrees(manifest["name"], tuple(manifest["inputs"]), model, margin),
            codes,
        )
