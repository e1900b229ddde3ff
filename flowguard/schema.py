"""Column roles, declared schemas and defaults shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Flow table: key columns, target, stratum and the file tag.
KEY = ("src", "id")
LABEL = "label"
STRATUM = "attack_cat"
SOURCE = "src"
TRAIN_SRC, TEST_SRC = "train", "test"

# Categorical features: encoded to codes, scaled like the rest, never perturbed.
CATEGORICAL = ("proto", "service", "state")

# The 42 flow features in file order, with their declared types.
FEATURE_TYPES: tuple[tuple[str, T.DataType], ...] = (
    ("dur", T.DoubleType()),
    ("proto", T.StringType()),
    ("service", T.StringType()),
    ("state", T.StringType()),
    ("spkts", T.LongType()),
    ("dpkts", T.LongType()),
    ("sbytes", T.LongType()),
    ("dbytes", T.LongType()),
    ("rate", T.DoubleType()),
    ("sttl", T.LongType()),
    ("dttl", T.LongType()),
    ("sload", T.DoubleType()),
    ("dload", T.DoubleType()),
    ("sloss", T.LongType()),
    ("dloss", T.LongType()),
    ("sinpkt", T.DoubleType()),
    ("dinpkt", T.DoubleType()),
    ("sjit", T.DoubleType()),
    ("djit", T.DoubleType()),
    ("swin", T.LongType()),
    ("stcpb", T.LongType()),
    ("dtcpb", T.LongType()),
    ("dwin", T.LongType()),
    ("tcprtt", T.DoubleType()),
    ("synack", T.DoubleType()),
    ("ackdat", T.DoubleType()),
    ("smean", T.LongType()),
    ("dmean", T.LongType()),
    ("trans_depth", T.LongType()),
    ("response_body_len", T.LongType()),
    ("ct_srv_src", T.LongType()),
    ("ct_state_ttl", T.LongType()),
    ("ct_dst_ltm", T.LongType()),
    ("ct_src_dport_ltm", T.LongType()),
    ("ct_dst_sport_ltm", T.LongType()),
    ("ct_dst_src_ltm", T.LongType()),
    ("is_ftp_login", T.LongType()),
    ("ct_ftp_cmd", T.LongType()),
    ("ct_flw_http_mthd", T.LongType()),
    ("ct_src_ltm", T.LongType()),
    ("ct_srv_dst", T.LongType()),
    ("is_sm_ips_ports", T.LongType()),
)
FEATURES: tuple[str, ...] = tuple(name for name, _ in FEATURE_TYPES)

# Declared schema of one flow file (without the file tag).
FLOW_FILE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(name, dtype) for name, dtype in FEATURE_TYPES]
    + [T.StructField(STRATUM, T.StringType()), T.StructField(LABEL, T.IntegerType())]
)
# Declared schema of the combined table, tagged by file.
FLOW_SCHEMA = T.StructType(FLOW_FILE_SCHEMA.fields + [T.StructField(SOURCE, T.StringType())])

# Text written for a null categorical value once it is cast to string.
NULL_TEXT = "nan"

# Training and attack defaults of the saved-model settings.
DEFAULTS = {
    "epochs": 10,
    "batch_size": 512,
    "lr": 1e-3,
    "lr_det": 3e-3,
    "lambda_det": 1.0,
    "lambda_act": 1.0,
    "act_margin": 9e-4,
    "threshold": 0.5,
    "seed": 42,
    "patience": 5,
    "min_delta": 1e-4,
    "eps": 0.1,
    "pgd_steps": 20,
    "pgd_evade_weight": 1.0,
    "hidden": 128,
    "n_classes": 2,
    "detach": True,
    "detector_hidden": 64,
    "use_act_loss": True,
}
# Keys a stored model configuration may hold; anything else is dropped with a warning.
CONFIG_KEYS = (
    "epochs", "batch_size", "lr", "lr_det", "lambda_det", "lambda_act", "act_margin",
    "task_loss_on_adv", "threshold", "seed", "patience", "min_delta", "eps", "pgd_steps",
    "pgd_alpha", "pgd_evade_weight", "hidden", "n_classes", "detach", "detector_hidden",
    "use_act_loss",
)
ATTACKS = ("fgsm", "pgd", "pgd_adaptive")
FAMILIES = ("detector", "alignment")

# Validation split share and seed of the stratified split.
VAL_SHARE = 0.3
SPLIT_SEED = 42
PROBE_SIZE = 2048
