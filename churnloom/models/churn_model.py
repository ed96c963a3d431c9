"""A fitted encoder and classifier, persisted together and used to score feature rows."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from churnloom.config import DEFAULT_SEED, SCORE
from churnloom.encoding.encoder import FeatureEncoder
from churnloom.encoding.spec import MEMBER_SPEC, FeatureSpec
from churnloom.models.classifiers import (
    Classifier,
    load_classifier,
    predictions_column,
    save_classifier,
)
from churnloom.models.learners import DEFAULT_MODEL_TYPE, ModelConfig, get_learner
from churnloom.models.matrix import TrainingMatrix
from churnloom.session import run_concurrently
from churnloom.sources.folders import Folder

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class ChurnModel:
    """A fitted pipeline that predicts churn probability from feature rows."""

    model_type: str
    setting: ModelConfig
    encoder: FeatureEncoder
    classifier: Classifier

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        model_type: str = DEFAULT_MODEL_TYPE,
        config: ModelConfig | None = None,
        spec: FeatureSpec = MEMBER_SPEC,
        seed: int = DEFAULT_SEED,
    ) -> ChurnModel:
        """Fit the encoder and classifier on a DataFrame with key and label columns."""
        learner = get_learner(model_type)
        config = config or learner.default
        encoder = FeatureEncoder.fit(train_df, spec, learner.standardize)
        classifier = learner.fit(TrainingMatrix.build(train_df, encoder, seed), config)
        return cls(model_type, config, encoder, classifier)

    @property
    def spec(self) -> FeatureSpec:
        """The columns that the model was trained on."""
        return self.encoder.spec

    def score(self, df: DataFrame, output_col: str = SCORE) -> DataFrame:
        """Add a churn probability column. Raises if a column in the feature spec is missing."""
        scores = predictions_column(df.sparkSession, [self.classifier])
        scored_df = self.encoder.transform(df).withColumn(output_col, scores[0])
        return scored_df.drop("numbers", "term_slots")

    def save(self, folder: Folder) -> None:
        """Save the model to a new folder. The metadata file is written last as a completion marker."""
        run_concurrently(
            folder.spark,
            [
                lambda: self.encoder.save(folder),
                lambda: save_classifier(self.classifier, folder / "classifier"),
            ],
        )
        folder.write_note(
            _METADATA_FILE,
            {"model_type": self.model_type, "setting": asdict(self.setting)},
        )

    @classmethod
    def load(cls, folder: Folder) -> ChurnModel:
        """Load a model written by `save`."""
        metadata = folder.read_note(_METADATA_FILE)
        if metadata is None:
            raise FileNotFoundError(f"No model is stored in {folder.path}")
        learner = get_learner(metadata["model_type"])
        # A model saved by an earlier version may include hyperparameters that no longer exist.
        params = {
            name: value
            for name, value in metadata["setting"].items()
            if hasattr(learner.default, name)
        }
        return cls(
            metadata["model_type"],
            replace(learner.default, **params),
            FeatureEncoder.load(folder),
            load_classifier(learner.classifier, folder / "classifier"),
        )
