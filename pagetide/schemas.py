"""Event schemas for each pipeline stage, from the live feed to the event log.

Every stage includes ``seq``, a unique sequence number that defines arrival order. It is stored separately from
the JSON payload. "First" and "last" mean lowest and highest ``seq`` throughout the library.
"""

# Type of a seq that encodes a full Kafka position. It may replace BIGINT for seq in the schemas below.
WIDE_SEQ = "decimal(38,0)"

# A frame as received from the live feed.
FRAME = "seq BIGINT, received_at TIMESTAMP, event STRING, data STRING"

# A message on the raw or the clean topic. The value is UTF-8 JSON.
MESSAGE = "seq BIGINT, published_at TIMESTAMP, value BINARY"

# Fields parsed from a raw message. All others are ignored.
RAW_PAYLOAD = (
    "meta STRUCT<domain: STRING, dt: STRING>, page_id BIGINT, page_title STRING, comment STRING, "
    "page_is_redirect BOOLEAN, performer STRUCT<user_id: BIGINT, user_text: STRING, user_is_bot: BOOLEAN>"
)

# Maps each field on the clean topic to its source path in the raw payload.
CLEAN_FIELDS = {
    "domain": "meta.domain",
    "created_at": "meta.dt",
    "page_id": "page_id",
    "page_title": "page_title",
    "comment": "comment",
    "is_redirect": "page_is_redirect",
    "user_id": "performer.user_id",
    "user_name": "performer.user_text",
    "user_is_bot": "performer.user_is_bot",
}

# Events missing any of these fields are dropped.
REQUIRED_FIELDS = ("domain", "created_at", "user_id", "page_id", "page_title")

# Reader schema for clean messages. The bot flag is a string because some producers quote it.
CLEAN_PAYLOAD = (
    "domain STRING, created_at STRING, page_id BIGINT, page_title STRING, comment STRING, "
    "is_redirect BOOLEAN, user_id BIGINT, user_name STRING, user_is_bot STRING"
)

# A row of the event log. Only user_name is nullable.
EVENT = (
    "seq BIGINT, domain STRING, created_at TIMESTAMP, page_id BIGINT, page_title STRING, "
    "user_id BIGINT, user_name STRING, comment STRING, user_is_bot BOOLEAN"
)

# A request to one of the query endpoints. Parameters that the endpoint does not accept are null.
REQUEST = (
    "request_id BIGINT, requested_at TIMESTAMP, endpoint STRING, page_id BIGINT, user_id BIGINT, "
    "domain STRING, start_date DATE, end_date DATE"
)
