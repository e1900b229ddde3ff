"""A Spark ML estimator for flow classifiers of any shape, with detectors of perturbed inputs.

``FlowClassifier`` takes the widths of the hidden layers, which of them a detector head reads, and all
training settings as parameters. It fits the preparation of the flows and the network together, and both
are saved as one unit, so a loaded model scores raw flows without the training data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader,
                             MLWritable, MLWriter)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard import schema as S
from flowguard.functions import network as N
from flowguard.functions.shipping import ship_package
from flowguard.operators import prepare as P
from flowguard.operators import train as T
from flowguard.plans.training_jobs import fit_many
from flowguard.session import run_dir, write_table
from flowguard.sources.catalog import SavedModel, network_of, own_layout

OUTPUTS = {"prediction": "int", "head_scores": "array<double>", "adv_score": "double", "flagged": "boolean"}
DISTANCE_LOSSES = ("none", "repulsion", "attraction")


class _FlowParams(Params):
    """Parameters that the estimator and its model share."""

    widths = Param(Params._dummy(), "widths", "widths of the hidden layers, in order", TypeConverters.toListInt)
    heads = Param(Params._dummy(), "heads", "hidden layers, counted from 0, that detector heads and the distance loss read", TypeConverters.toListInt)
    detectorHidden = Param(Params._dummy(), "detectorHidden", "hidden width of the detector heads; 0 for none", TypeConverters.toInt)
    layerNorm = Param(Params._dummy(), "layerNorm", "whether the features are normalized in each row first", TypeConverters.toBoolean)
    distanceLoss = Param(Params._dummy(), "distanceLoss", f"loss on distances between clean and perturbed activations: {', '.join(DISTANCE_LOSSES)}", TypeConverters.toString)
    margins = Param(Params._dummy(), "margins", "distances the repulsion loss asks for, one for each of heads", TypeConverters.toListFloat)
    taskOnCopies = Param(Params._dummy(), "taskOnCopies", "whether the class is also learnt from perturbed copies", TypeConverters.toBoolean)
    epochs = Param(Params._dummy(), "epochs", "most epochs", TypeConverters.toInt)
    batchSize = Param(Params._dummy(), "batchSize", "rows of a weight update", TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "learning rate of the classifier", TypeConverters.toFloat)
    headLearningRate = Param(Params._dummy(), "headLearningRate", "learning rate of the detector heads", TypeConverters.toFloat)
    attack = Param(Params._dummy(), "attack", f"attack that perturbs the training rows: {', '.join(S.ATTACKS)}", TypeConverters.toString)
    eps = Param(Params._dummy(), "eps", "largest change of a scaled feature", TypeConverters.toFloat)
    attackSteps = Param(Params._dummy(), "attackSteps", "steps of the attack", TypeConverters.toInt)
    patience = Param(Params._dummy(), "patience", "epochs without a better validation score before training may stop", TypeConverters.toInt)
    threshold = Param(Params._dummy(), "threshold", "flows with a higher detector score are flagged", TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "seed of weights and attacks", TypeConverters.toInt)

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(widths=[256, 128, 64], heads=[0, 2], detectorHidden=S.DEFAULTS["detector_hidden"], layerNorm=True, distanceLoss="none",
                         taskOnCopies=False, epochs=S.DEFAULTS["epochs"], batchSize=S.DEFAULTS["batch_size"], learningRate=S.DEFAULTS["lr"],
                         headLearningRate=S.DEFAULTS["lr_det"], attack="pgd", eps=S.DEFAULTS["eps"], attackSteps=S.DEFAULTS["pgd_steps"],
                         patience=S.DEFAULTS["patience"], threshold=S.DEFAULTS["threshold"], seed=S.DEFAULTS["seed"])

    def _shape(self):
        """Layers of the backbone, the indices of those that heads read, and the heads' width."""
        widths, heads = self.getOrDefault("widths"), self.getOrDefault("heads")
        if not widths or min(widths) < 1:
            raise ValueError("widths must name at least one hidden layer, each of width 1 or more")
        if heads != sorted(set(heads)) or any(not 0 <= h < len(widths) for h in heads):
            raise ValueError(f"heads must be ascending places of the {len(widths)} hidden layers, counted from 0")
        layout, places = own_layout(len(S.FEATURES), widths, self.getOrDefault("layerNorm"))
        return layout, tuple(places[h] for h in heads), (self.getOrDefault("detectorHidden") or None) if heads else None

    def _model(self, network: N.Network) -> SavedModel:
        eps = self.getOrDefault("eps")
        mask = np.array([0.0 if f in S.CATEGORICAL else 1.0 for f in S.FEATURES])
        return SavedModel(1, network, list(S.FEATURES), mask, self.getOrDefault("threshold"), eps, self.getOrDefault("attackSteps"), eps / 4,
                          S.DEFAULTS["pgd_evade_weight"], self.getOrDefault("attack"), self.getOrDefault("attack"), False, None, {})

    def _settings(self) -> T.TrainSettings:
        loss, heads = self.getOrDefault("distanceLoss"), self.getOrDefault("heads")
        if loss not in DISTANCE_LOSSES:
            raise ValueError(f"unknown distance loss {loss!r}")
        if loss == "attraction" and heads and self.getOrDefault("detectorHidden"):
            raise ValueError("detector heads cannot be combined with attraction loss, which removes what they detect")
        margins = tuple(self.getOrDefault("margins")) if self.isDefined("margins") else (S.DEFAULTS["act_margin"],) * len(heads)
        if loss == "repulsion" and len(margins) != len(heads):
            raise ValueError(f"{len(margins)} margins for {len(heads)} heads")
        return T.TrainSettings(epochs=self.getOrDefault("epochs"), lr=self.getOrDefault("learningRate"), lr_det=self.getOrDefault("headLearningRate"),
                               task_on_adv=self.getOrDefault("taskOnCopies"), act=None if loss == "none" else loss, margins=margins,
                               seed=self.getOrDefault("seed"), patience=self.getOrDefault("patience"), batch_size=self.getOrDefault("batchSize"))


class FlowClassifier(Estimator, _FlowParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a flow classifier to the rows of ``src`` train; parameters are described by ``explainParams()``.

    Flows must have the columns of the flow table and each (src, id) once. Part of them, chosen by a hash
    within each attack category, validates the epochs; the best one's weights are kept.
    """

    @keyword_only
    def __init__(self, **params):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, flows: DataFrame) -> "FlowClassifierModel":
        settings = self._settings()
        start = self._model(T.random_network("own", *self._shape(), settings.seed))
        train = flows.where(F.col(S.SOURCE) == S.TRAIN_SRC)
        fitted = P.fit_preparation(train)
        rows = write_table(P.apply_preparation(train, fitted), run_dir(flows.sparkSession, "estimator_rows"), ["split"])
        data = T.deal_batches(rows.where("split = 'train'"), batch_size=settings.batch_size)
        best, history = fit_many(data, rows.where("split = 'val'"), {start.model_id: (start, settings)})
        model = FlowClassifierModel(best[start.model_id].network, fitted.vocabulary, fitted.statistics)
        model.history = history.drop("model_id")
        return self._copyValues(model)


class FlowClassifierModel(Model, _FlowParams, MLReadable, MLWritable):
    """Adds ``prediction``, ``head_scores`` (null without heads), their mean ``adv_score`` and ``flagged`` to flows.

    A category that training never saw has a code of its own. A flow with a null or non-finite numeric feature
    gets nulls. ``history`` describes the epochs of a model just fitted.
    """

    history: DataFrame | None = None

    def __init__(self, network: N.Network | None = None, vocabulary: P.Vocabulary | None = None, statistics: P.ScalingStats | None = None):
        super().__init__()
        self.network, self.vocabulary, self.statistics = network, vocabulary, statistics

    def _transform(self, flows: DataFrame) -> DataFrame:
        if clash := sorted(set(OUTPUTS) & set(flows.columns)):
            raise ValueError(f"the flows already have columns {', '.join(clash)}")
        ship_package(flows.sparkSession)
        shared = flows.sparkSession.sparkContext.broadcast(self._model(self.network))

        def score(features: pa.Array) -> pa.Array:
            return scored(shared.value, features)

        inputs = {f: self.vocabulary.lookup(f) if f in S.CATEGORICAL else F.col(f) for f in S.FEATURES}
        kinds = ", ".join(f"{name}: {kind}" for name, kind in OUTPUTS.items())
        found = F.arrow_udf(score, f"struct<{kinds}>")(self.statistics.standardized(inputs))
        result = "scores"
        while result in flows.columns:
            result += "_"
        return flows.withColumn(result, found).select(*flows.columns, *[F.col(result)[name].alias(name) for name in OUTPUTS])

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


def scored(model: SavedModel, features: pa.Array) -> pa.Array:
    """The output columns for an array of scaled feature vectors."""
    x = features.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(features), -1)
    bad = ~np.isfinite(x).all(axis=1)
    found = model.network.forward(np.where(bad[:, None], 0.0, x))
    columns = [pa.array(found.logits.argmax(1).astype(np.int32), mask=bad)]
    if found.det_logits is None:
        columns += [pa.nulls(len(x), kind) for kind in (pa.list_(pa.float64()), pa.float64(), pa.bool_())]
    else:
        heads = N.sigmoid(found.det_logits)
        score = heads.mean(axis=1)
        columns += [pa.array([None if b else row for b, row in zip(bad, heads.tolist())], pa.list_(pa.float64())),
                    pa.array(score, mask=bad), pa.array(score > model.threshold, mask=bad)]
    return pa.StructArray.from_arrays(columns, list(OUTPUTS))


class _ModelWriter(MLWriter):
    def __init__(self, model: FlowClassifierModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark, model = self.sparkSession, self.model
        DefaultParamsWriter.saveMetadata(model, path, spark)
        tensors = [(*key, p.reshape(-1).tolist()) for key, p in N.parameters(model.network).items()]
        spark.createDataFrame(tensors, "head int, layer int, param string, value array<double>").write.parquet(f"{path}/weights")
        model.vocabulary.to_frame(spark).write.parquet(f"{path}/vocabulary")
        model.statistics.to_frame(spark).write.parquet(f"{path}/statistics")


class _ModelReader(MLReader):
    def load(self, path: str) -> FlowClassifierModel:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        model = FlowClassifierModel(None, P.Vocabulary.collect(spark.read.parquet(f"{path}/vocabulary")),
                                    P.ScalingStats.from_frame(spark.read.parquet(f"{path}/statistics")))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        # One row for each tensor of the network.
        tensors = {(r["head"], r["layer"], r["param"]): np.array(r["value"]) for r in spark.read.parquet(f"{path}/weights").collect()}
        model.network = network_of("own", *model._shape(), tensors)
        return model
