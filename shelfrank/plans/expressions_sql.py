"""DuckDB expressions shared by the ``*_sql`` modules.

The default rules are reimplemented independently here, so that a bug in ``shelfrank.rules`` shows
up as a mismatch between a job and its reference query.
"""

SPACE = r"[\t-\r\x{85}\p{Z}]"


def whole_word(pattern: str) -> str:
    return rf"(^|[^\p{{L}}\p{{N}}_])({pattern})($|[^\p{{L}}\p{{N}}_])"


# Regex patterns for the default product features, in display order.
_FEATURES = {
    "wireless": "wireless|bluetooth",
    "microphone": f"microphone|{whole_word('mic')}",
    "over-ear": "over-ear|over ear",
    "noise cancelling": "noise cancell|anc",
    "battery life": f"battery|playtime|hours|{whole_word('60h|100h')}",
    "school-friendly": "school|student|classroom|study",
    "tv/home use": f"{whole_word('tv')}|transmitter|optical|rca|home",
    "curved display": "curved",
    "high refresh rate": "144hz|165hz|180hz|200hz|240hz|refresh",
    "fast response": "1ms|2ms|response",
    "high resolution": "qhd|uhd|4k|1440p|1080p|fhd",
    "ergonomic": "ergonomic|vertical|wrist|carpal",
    "portable": "portable|foldable|lightweight",
    "comfort": "comfort|soft|padded",
    "built-in speakers": "speakers",
    "low latency": "low latency|no delay",
}

LISTING_TEXT = "lower(coalesce(title, '') || ' ' || coalesce(product_text, ''))"

TRUST_LABEL = """CASE
    WHEN avg_rating >= 4.3 AND review_count >= 40 THEN 'highly trusted'
    WHEN avg_rating >= 4.0 AND review_count >= 40 THEN 'well established'
    WHEN avg_rating >= 4.0 AND review_count >= 20 THEN 'well reviewed'
    WHEN avg_rating >= 3.5 AND review_count >= 10 THEN 'reasonably rated'
    ELSE 'more weakly supported by buyer feedback' END"""

PRICE_BUCKET = """CASE
    WHEN price IS NULL OR NOT isfinite(price) THEN 'unknown'
    WHEN price < 50 THEN 'budget' WHEN price < 150 THEN 'mid-range' ELSE 'premium' END"""

VALUE_BONUS = """(CASE price_bucket
    WHEN 'budget' THEN 0.15 WHEN 'mid-range' THEN 0.08 WHEN 'unknown' THEN 0.03
    ELSE 0 END)::DOUBLE"""

_NAME = rf"""regexp_replace(
    regexp_extract(coalesce(title, ''), '^[^,\-|()\[\]]*'), '^{SPACE}+|{SPACE}+$', '', 'g')"""
_WORDS = f"regexp_split_to_array({_NAME}, '{SPACE}+')"
SHORT_TITLE = (
    f"if(len({_WORDS}) > 6, array_to_string({_WORDS}[1:6], ' ') || '...', {_NAME})"
)

FEATURE_TEXT = "if(len(key_features) > 0, array_to_string(key_features[1:3], ', '), 'strong relevance')"


def features(text: str) -> str:
    tag_exprs = (
        f"if(regexp_matches({text}, '{pattern}'), '{tag}', NULL)"
        for tag, pattern in _FEATURES.items()
    )
    return f"list_filter([{', '.join(tag_exprs)}], lambda label: label IS NOT NULL)"


def finite_or_null(value: str) -> str:
    return f"if(isfinite({value}), {value}, NULL)"


def is_valid_vector(vector: str, size: int) -> str:
    finite_count = f"len(list_filter({vector}, lambda x: isfinite(x)))"
    return f"coalesce(len({vector}) = {size} AND {finite_count} = {size}, false)"


def select_valid_vectors(table: str, key_cols: str, vector_col: str, size: int) -> str:
    """Return a subquery selecting ``key_cols`` and each valid vector as ``v`` (``DOUBLE[]``)."""
    return f"(SELECT {key_cols}, {vector_col}::DOUBLE[] AS v FROM {table} WHERE {is_valid_vector(vector_col, size)})"


def cosine(left: str, right: str) -> str:
    norm_product = f"sqrt(list_dot_product({left}, {left})) * sqrt(list_dot_product({right}, {right}))"
    return f"coalesce(round(list_dot_product({left}, {right}) / nullif({norm_product}, 0), 9), 0)"


def min_max_scale(value: str, partition_by: str) -> str:
    min_value, max_value = (
        f"{agg}({value}) OVER (PARTITION BY {partition_by})" for agg in ("min", "max")
    )
    return (
        f"coalesce(({value} - {min_value}) / nullif({max_value} - {min_value}, 0), 0)"
    )


def rank(partition_by: str, order_by: str) -> str:
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT"


def md5_number(text: str) -> str:
    return f"('0x' || md5({text})[1:8])::BIGINT"


def hashed_vectors(table: str, text_col: str) -> str:
    """Return a subquery adding the hashing encoder's ``embedding`` of ``text_col`` to ``table``."""
    tokens = rf"regexp_extract_all(lower(coalesce({text_col}, '')), '[\p{{L}}\p{{N}}]+')[1:256]"
    return f"""(
        WITH hashed AS (
            SELECT *, list_transform({tokens}, lambda t: {md5_number("t")}) AS hashes FROM {table}
        ), summed AS (
            SELECT * EXCLUDE (hashes), list_transform(range(64), lambda i: coalesce(list_sum(
                list_transform(hashes, lambda h: if(h % 64 = i, 1 - 2 * (h // 64 % 2), 0))
            ), 0)::DOUBLE) AS sums
            FROM hashed
        ), measured AS (SELECT *, sqrt(list_dot_product(sums, sums)) AS norm FROM summed)
        SELECT * EXCLUDE (sums, norm),
            list_transform(sums, lambda x: x / greatest(norm, 1e-12)) AS embedding
        FROM measured
    )"""


REQUEST_VECTORS = select_valid_vectors(
    "search_requests", "request_id, query", "query_embedding", 64
)
PRODUCT_VECTORS = select_valid_vectors(
    "product_vectors", "parent_asin", "embedding", 64
)
USER_FACTORS = select_valid_vectors("user_model", "user_id, user_idx", "factors", 10)
ITEM_FACTORS = select_valid_vectors(
    "item_model", "parent_asin, item_idx", "factors", 10
)

COUNTABLE_REVIEWS = (
    "(SELECT * FROM reviews WHERE parent_asin <> '' AND rating BETWEEN 1 AND 5)"
)
VALID_REVIEWS = f"(SELECT * FROM {COUNTABLE_REVIEWS} WHERE user_id <> '')"
