"""Schemas of the stored tables, and the genre vocabulary shared by models and features."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Catalog genres. Their order determines the retriever's category codes and input feature order.
GENRES = (
    "action",
    "comedy",
    "drama",
    "docu",
    "sports",
    "music",
    "kids",
    "horror",
    "reality",
    "news",
)

_TEXT = StringType()
_TIME = TimestampType()
_FLAG = BooleanType()
_SHORT = ShortType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_VECTOR = ArrayType(_DOUBLE)
_MATRIX = ArrayType(_VECTOR)


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


EVENT_SCHEMA = _build_struct(
    event_id=_TEXT,
    event_type=_TEXT,
    user_id=_TEXT,
    item_id=_TEXT,
    session_id=_TEXT,
    surface=_TEXT,
    device=_TEXT,
    position=_SHORT,
    is_new_user=_FLAG,
    category=_TEXT,
    price_tier=_SHORT,
    value=DecimalType(10, 2),
    impression_id=_TEXT,
    ts=_TIME,
)
EVENT_LOG_SCHEMA = StructType([*EVENT_SCHEMA.fields, StructField("ingested_at", _TIME)])
EVENT_KEY = ["event_id", "ts"]
TIME_ORDER = ["ts", "event_id"]

MESSAGE_SCHEMA = _build_struct(
    partition_id=_LONG, msg_offset=_LONG, msg_key=_TEXT, arrived_at=_TIME, payload=_TEXT
)
MESSAGE_KEY = ["partition_id", "msg_offset"]
ARRIVAL_ORDER = ["arrived_at", "partition_id", "msg_offset"]

CATALOG_SCHEMA = _build_struct(
    item_id=_TEXT, category=_TEXT, brand=_TEXT, price_tier=_SHORT, created_at=_TIME
)
LEDGER_SCHEMA = _build_struct(load_day=DateType(), row_count=_LONG, finished_at=_TIME)
REQUEST_SCHEMA = _build_struct(
    request_id=_LONG, user_id=_TEXT, k=_INT, requested_at=_TIME
)

SERVED_ITEM_SCHEMA = _build_struct(
    item_id=_TEXT,
    score=_DOUBLE,
    model_score=_DOUBLE,
    reason=_TEXT,
    retrieved_via=_TEXT,
    category=_TEXT,
    price_tier=_SHORT,
)
SERVING_LOG_SCHEMA = _build_struct(
    call_id=_LONG,
    user_id=_TEXT,
    ts=_TIME,
    cold_start=_FLAG,
    tower_eligible=_FLAG,
    retrieval_s=_DOUBLE,
    ranking_s=_DOUBLE,
    rerank_s=_DOUBLE,
    served=ArrayType(SERVED_ITEM_SCHEMA),
)
OFFSET_SAMPLE_SCHEMA = _build_struct(
    sampled_at=_TIME,
    consumer_group=_TEXT,
    partition_id=_LONG,
    low_offset=_LONG,
    high_offset=_LONG,
    committed_offset=_LONG,
)

ITEM_VECTORS_SCHEMA = _build_struct(item_id=_TEXT, embedding=ArrayType(FloatType()))
TOWER_MODEL_SCHEMA = _build_struct(
    tower=_TEXT,
    features=ArrayType(_TEXT),
    means=_VECTOR,
    deviations=_VECTOR,
    category_vectors=_MATRIX,
    w1=_MATRIX,
    b1=_VECTOR,
    w2=_MATRIX,
    b2=_VECTOR,
)
TREE_NODE_SCHEMA = _build_struct(
    feature=_TEXT,
    threshold=_DOUBLE,
    categories=ArrayType(_TEXT),
    null_left=_FLAG,
    left_node=_INT,
    right_node=_INT,
    leaf=_DOUBLE,
)
RANKER_TREES_SCHEMA = _build_struct(tree_id=_LONG, nodes=ArrayType(TREE_NODE_SCHEMA))

TABLE_SCHEMAS = {
    "event_log": EVENT_LOG_SCHEMA,
    "event_messages": MESSAGE_SCHEMA,
    "backfill_lines": _build_struct(file_name=_TEXT, line_no=_LONG, line=_TEXT),
    "backfill_ledger": LEDGER_SCHEMA,
    "item_catalog": CATALOG_SCHEMA,
    "catalog_lines": _build_struct(line_no=_LONG, line=_TEXT),
    "rec_requests": REQUEST_SCHEMA,
    "serving_log": SERVING_LOG_SCHEMA,
    "offset_samples": OFFSET_SAMPLE_SCHEMA,
    "item_vectors": ITEM_VECTORS_SCHEMA,
    "tower_model": TOWER_MODEL_SCHEMA,
    "ranker_trees": RANKER_TREES_SCHEMA,
}
