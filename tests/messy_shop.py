"""Generate a small shop dataset with many edge-case values, duplicates, ties and skewed keys.

All data, including the deliberately corrupted text and model completions, is synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from math import inf, nan

WORDS = [
    *"Wireless BLUETOOTH mic mic_ émic (mic) 60h 160h tv Advanced school soft home 4K 12ms".split(),
    *"wrist 144Hz battery Mouse mousepad screen Headset notebook keyboard cable".split(),
    *["c++", ".*", "Büro"],
    *[
        "over ear",
        "over\u00a0ear",
        "no delay",
        "軽量",
        "Модель",
        "ＵＳＢ",
        "🎧",
        '27"',
        "a\\",
        "x²",
    ],
]
SEPARATORS = [" "] * 12 + [
    "  ",
    ", ",
    "-",
    "\u00a0",
    "\u3000",
    "\n",
    "\r\n",
    "\t",
    " | ",
    " [",
]
PRICES = [None, nan, inf, -inf, -3.0, 0.0, 12.5, 49.99, 50.0, 149.99, 150.0, 999.0]
PRICE_TEXTS = [
    None,
    "",
    "12.99",
    " $1,299.00\n",
    "from 9.50",
    "9.",
    ".5",
    "-4",
    "1e3",
    "$ 7",
    "٣",
]
MEANS = [None, nan, 0.0, -1.0, 3.5, 3.55, 4.0, 4.25, 4.3, 4.45, 1e4]
SCORES = [None, nan, inf, -0.0, 0.0, 0.25, 0.25, 0.5, 0.5, 0.6, 0.75, 0.8, 1.0, -2.0]

# Code point order differs from UTF-16 order for the last two, and from collations for the rest.
EDGE_CASE_IDS = ["a", "A", "a ", " ", "é", "\uff5e", "\U0001f3a7"]
PRODUCTS = [*(f"P{i}" for i in range(140)), *EDGE_CASE_IDS]
USERS = [*(f"U{i}" for i in range(60)), *EDGE_CASE_IDS]
REQUESTS = list(range(-2, 38))


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_replace(value, *edge_cases):
        return choice([None, *edge_cases]) if rng.random() < 0.15 else value

    def choose_skewed(keys: list):
        """Sample the first key a third of the time, otherwise from a long-tailed distribution."""
        return (
            keys[0]
            if rng.random() < 1 / 3
            else keys[-1 - int(len(keys) * rng.random() ** 3)]
        )

    def generate_text(max_words: int):
        phrase = "".join(
            choice(WORDS) + choice(SEPARATORS) for _ in range(rng.randint(1, max_words))
        )
        indent = choice(["", "", " ", "\u00a0"])
        return maybe_replace(indent + phrase, "", "null", "?!", "w " * 300 + "curved")

    def generate_vector(size: int, low: int):
        vector_rng = random.Random(choose_skewed(list(range(400))))
        values = [vector_rng.randint(low, 8) / 4 for _ in range(size)]
        corrupted = [[invalid, *values[1:]] for invalid in (None, nan, inf, -inf)]
        return maybe_replace(
            values, [], values[:-1], values * 3, [0.0] * size, [0.0] * size, *corrupted
        )

    def generate_timestamp() -> datetime:
        return datetime(2023, 12, 1) + timedelta(hours=84 * rng.randint(0, 35))

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = (
            rows + [choice(rows)] * (len(rows) // 4) + rng.sample(rows, len(rows) // 10)
        )
        return rng.sample(rows, len(rows))

    def sample_keys(keys: list) -> list:
        return [keys[0], *rng.sample(keys[1:], len(keys) * 9 // 10)]

    def generate_impressions() -> list[tuple[int, str]]:
        sizes = {
            r: choice([1, 1, 2, 3, 9, 12, 25]) for r in [*sample_keys(REQUESTS), 99]
        } | {5: 140}
        return [(r, p) for r, size in sizes.items() for p in rng.sample(PRODUCTS, size)]

    def generate_token_states() -> dict:
        count = rng.randint(1, 4)
        states = [
            maybe_replace([rng.randint(-8, 8) / 4] * 3, [1.0], [nan] * 3, [])
            for _ in range(count)
        ]
        mask = [choice([0, 0, 1, 1, 1, 1, 1, 1, 1, 2, None]) for _ in range(count)]
        return {
            "token_vectors": maybe_replace(states, []),
            "attention_mask": maybe_replace(mask, [], mask + [1]),
        }

    def generate_factors(kind: str, id_col: str, ids: list) -> list[dict]:
        entries = zip(ids, rng.sample(range(1000), len(ids)))
        rows = [
            {id_col: id_, f"{kind}_idx": idx, "factors": generate_vector(10, -1)}
            for id_, idx in entries
        ]
        rows[0]["factors"] = [0.5] * 10
        return rows

    return {
        "products": [
            {
                "parent_asin": p,
                "title": generate_text(9),
                "product_text": generate_text(6),
                "price": choice(PRICES),
            }
            for p in sample_keys(PRODUCTS)
        ],
        "product_feed": add_duplicates(
            [
                {
                    "feed_id": i,
                    "parent_asin": maybe_replace(
                        choose_skewed([*PRODUCTS, "new", "newer"]), ""
                    ),
                    "title": generate_text(4),
                    "features": maybe_replace([generate_text(2), generate_text(2)], []),
                    "description": maybe_replace([generate_text(5)], []),
                    "price_text": choice(PRICE_TEXTS),
                    "is_deleted": choice([None, False, False, True]),
                    "changed_at": maybe_replace(generate_timestamp()),
                }
                for i in range(300)
            ]
        ),
        "reviews": add_duplicates(
            [
                {
                    "user_id": maybe_replace(choose_skewed(USERS), ""),
                    "parent_asin": maybe_replace(
                        choose_skewed(PRODUCTS), "", "delisted"
                    ),
                    "rating": maybe_replace(
                        choice([1.0, 3.5, 4.0, 5.0, 5.0, 5.0]), nan, inf, 0.0, 5.5
                    ),
                    "helpful_vote": maybe_replace(rng.randint(0, 9), -1),
                    "verified_purchase": choice([None, False, True]),
                    "ts": maybe_replace(generate_timestamp()),
                    "received_at": generate_timestamp(),
                }
                for _ in range(3000)
            ]
        ),
        "product_vectors": [
            {"parent_asin": p, "embedding": generate_vector(64, -3)}
            for p in sample_keys(PRODUCTS)
        ],
        "token_states": [
            {"parent_asin": p, **generate_token_states()} for p in PRODUCTS
        ],
        "search_requests": [
            {
                "request_id": r,
                "query": choose_skewed(
                    ["wireless mic", *(generate_text(2) for _ in range(3))]
                ),
                "user_id": (
                    USERS[0]
                    if r == 5
                    else maybe_replace(choose_skewed(USERS), "", "stranger")
                ),
                "query_embedding": generate_vector(64, -3),
                "requested_at": generate_timestamp(),
            }
            for r in REQUESTS
        ],
        "search_hits": add_duplicates(
            [
                dict(
                    request_id=r,
                    parent_asin=p,
                    title=generate_text(4),
                    semantic_score=choice(SCORES),
                )
                for r, p in generate_impressions()
            ]
        ),
        "user_model": generate_factors("user", "user_id", sample_keys(USERS)),
        "item_model": generate_factors("item", "parent_asin", sample_keys(PRODUCTS)),
        "archived_results": add_duplicates(
            [
                {
                    "request_id": r,
                    "query": generate_text(2),
                    "parent_asin": p,
                    "title": generate_text(8),
                    "semantic_score": choice(SCORES),
                    "als_score": choice(SCORES),
                    "final_score": choice(SCORES),
                    "avg_rating": choice(MEANS),
                    "review_count": choice([None, -1, 0, 9, 10, 20, 39, 40, 1234567]),
                    "total_helpful_votes": choice([None, -5, 0, 7, 300]),
                    "verified_purchase_ratio": choice([None, nan, 0.0, 0.5, 1.0, 1.5]),
                    "product_text": generate_text(3),
                    "price": choice(PRICES),
                    "price_bucket": choice(
                        [None, None, None, "", "Budget", "budget", "unknown"]
                    ),
                }
                for r, p in generate_impressions()
            ]
        ),
        "report_drafts": [
            {
                "report_id": i,
                "report_json": _generate_draft(rng),
                "completion": _generate_completion(rng),
            }
            for i in range(1500)
        ],
        "tag_rules": [
            {
                "rule_id": i,
                "tag": maybe_replace(
                    choose_skewed(["t1", "T1", "t2", "t3", "t4", "t5"]), ""
                ),
                "phrase": maybe_replace(choice([*WORDS, "w w", "ic", " "]), ""),
                "whole_word": choice([None, False, True, True]),
                "is_veto": choice([None, *[False] * 8, True]),
            }
            for i in range(70)
        ],
    }


def _generate_json_object(rng: random.Random, fields: dict[str, str]) -> str:
    """Generate a JSON object with occasional missing, mistyped, miscased or duplicate fields."""
    invalid_values = [
        "null",
        "5",
        "4.0",
        "true",
        '["x"]',
        '{"k":1,"k":2}',
        '"[{}]"',
        '"_"',
        '"7"',
        '""',
    ]
    pairs = []
    for key, value in fields.items():
        invalid = rng.choice(invalid_values)
        variants = [[], [(key, invalid)], [(key.title(), value)]]
        variants += [[(key, invalid), (key, value)], [(key, value), (key, invalid)]]
        pairs += rng.choice(variants) if rng.random() < 0.12 else [(key, value)]
    whitespace = rng.choice(["", " ", "\n  ", "\r\n\t"])
    return (
        "{"
        + ",".join(f'{whitespace}"{key}":{whitespace}{value}' for key, value in pairs)
        + whitespace
        + "}"
    )


def _generate_json_string(rng: random.Random) -> str:
    fragments = [
        "4.0",
        "4",
        "1,200",
        "1200",
        "7.",
        "1,,2",
        "ALS",
        "deals",
        "als_",
        "AI models",
    ]
    fragments += [
        "semantic\nscore",
        "{}",
        "100%s",
        '"',
        "\\",
        "\n",
        "é🎧",
        "$1",
        "fine",
        "...",
        "ai",
    ]
    text = " ".join(rng.choices(fragments, k=rng.randint(1, 3)))
    return json.dumps(text, ensure_ascii=rng.random() < 0.5)


def _maybe_corrupt(rng: random.Random, document: str) -> str | None:
    offset = rng.randrange(len(document))
    variants = [
        *(
            None,
            "",
            "null",
            "} {",
            document[:offset],
            document[:offset] + document[offset + 1 :],
        ),
        document[:offset]
        + rng.choice('"\\,:{}[]\n\t\0 \f\u00a0x0')
        + document[offset:],
        *(
            f"[{document}]",
            f"{document},{document}",
            f"{document}] {{}}",
            f"{document},{{}}] }}",
        ),
        *(
            f" {document}\n",
            f"{document} x",
            f"\ufeff{document}",
            document.replace('"', "'"),
        ),
        *(
            document[:-1] + suffix
            for suffix in (",}", ',"n":NaN}', ',"n":01}', "/**/}", ",n:1}")
        ),
    ]
    return rng.choice(variants) if rng.random() < 0.3 else document


def _generate_draft(rng: random.Random) -> str | None:
    def generate_entry() -> str:
        fields = {
            "parent_asin": f'"P{rng.randint(0, 4)}"',
            "display_title": _generate_json_string(rng),
            "final_score": rng.choice(["0.25", "1", "-1e-3"]),
            "avg_rating": rng.choice(["4.5", "null"]),
            "review_count": rng.choice(["12", "-3", "12.0", "1e2"]),
        }
        entry_json = _generate_json_object(rng, fields)
        return rng.choice(
            [entry_json] * 12 + ["null", "3", f"[{entry_json}]", json.dumps(entry_json)]
        )

    slots = rng.sample(["best_for_school", "best_for_comfort", "Zeal", "\\u00e9"], 3)
    fields = {
        name: _generate_json_string(rng)
        for name in ("query", "overview", "why_best_overall", "locale")
    }
    fields |= {
        "best_overall": generate_entry(),
        "best_value": generate_entry(),
        "specialized_picks": _generate_json_object(
            rng, {slot: generate_entry() for slot in slots}
        ),
        "top_results": "["
        + ",".join(generate_entry() for _ in range(rng.randint(0, 4)))
        + "]",
    }
    return _maybe_corrupt(rng, _generate_json_object(rng, fields))


def _generate_completion(rng: random.Random) -> str | None:
    fields = {
        name: _generate_json_string(rng)
        for name in ("overview", "why_best_overall", "notes")
    }
    payload = _maybe_corrupt(rng, _generate_json_object(rng, fields))
    return (
        payload and rng.choice(["%s", "Sure:\n%s\nDone.", "```json\n%s\n```"]) % payload
    )
