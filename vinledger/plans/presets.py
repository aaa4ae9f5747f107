"""Presets for the three job variants. Their results match on clean input and differ on dirty input.

* `RANKED` (recommended) validates rows before deduplicating by key, and prefers published,
  best-selling web rows. Premium prices must exceed both the z-score threshold and upper IQR fence.
* `FIRST_SEEN` (classic) keeps the first row per key and validates afterwards, so an invalid first
  row drops the key. It keeps fractional sales and parses dates.
* `GATED` (audited) retains every web column, keeps negative prices and sales for its quality gates
  to detect, and segments by sample z-score alone.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column

from vinledger.functions.casts import to_double, to_long, to_timestamp_lenient
from vinledger.functions.text import null_tokens, strip_text, trim_text
from vinledger.operators.rows import Cast
from vinledger.operators.segmentation import PremiumRule
from vinledger.schemas import ERP_VALUE_COLUMNS, WEB_VALUE_COLUMNS


@dataclass(frozen=True)
class SourceRules:
    """Casting, validation and deduplication rules for one source.

    `casts` defines the output columns and their order, unless `keeps_every_column` is set to
    retain all source columns.
    """

    key: str
    casts: Mapping[str, Cast]
    required: tuple[str, ...]
    products_only: bool = False
    validate_first: bool = True
    best_seller_wins: bool = False
    keeps_every_column: bool = False


@dataclass(frozen=True)
class Preset:
    """Source cleaning, revenue and premium segmentation rules for one job variant."""

    name: str
    sources: Mapping[str, SourceRules]
    premium_rule: PremiumRule
    keeps_negatives: bool = False


def _identity(cell: Column) -> Column:
    return cell


def _trim_to_null(cell: Column) -> Column:
    return null_tokens(trim_text(cell))


def _strip_and_nullify_nan(cell: Column) -> Column:
    return null_tokens(strip_text(cell), ["nan"], ignore_case=True)


def _strip_and_nullify_placeholders(cell: Column) -> Column:
    # Placeholders that DataFrame libraries write for missing values.
    return null_tokens(strip_text(cell), ["nan", "None", "<NA>"])


def _strip_after_null_check(cell: Column) -> Column:
    """Strip whitespace after the null check, so a tab-only value becomes an empty key, not null."""
    return strip_text(_trim_to_null(cell))


def _with_casts(rules: SourceRules, **casts: Cast) -> SourceRules:
    return replace(rules, casts={**rules.casts, **casts})


_ERP = SourceRules(
    key="product_id",
    casts={
        "product_id": to_long,
        "onsale_web": to_long,
        "price": to_double,
        "stock_quantity": to_long,
        "stock_status": _trim_to_null,
    },
    required=("product_id", *ERP_VALUE_COLUMNS),
)

_WEB = SourceRules(
    key="sku",
    casts={
        **dict.fromkeys(["sku", *WEB_VALUE_COLUMNS], _identity),
        "sku": _trim_to_null,
        "post_title": _trim_to_null,
        "post_status": trim_text,
        "post_type": trim_text,
        "total_sales": to_long,
        "average_rating": to_double,
        "rating_count": to_long,
    },
    required=("sku", "post_title", "total_sales"),
    products_only=True,
    best_seller_wins=True,
)

_LINK = SourceRules(
    key="product_id",
    casts={"product_id": to_long, "id_web": _trim_to_null},
    required=("product_id", "id_web"),
)

RANKED = Preset(
    name="ranked",
    sources={"erp": _ERP, "web": _WEB, "link": _LINK},
    premium_rule=PremiumRule(positive_only=True),
)

FIRST_SEEN = Preset(
    name="first_seen",
    sources={
        "erp": replace(
            _with_casts(_ERP, stock_status=_strip_and_nullify_nan), validate_first=False
        ),
        "web": replace(
            _WEB,
            casts={
                "sku": _strip_and_nullify_nan,
                "post_title": _strip_and_nullify_nan,
                "post_status": _strip_and_nullify_nan,
                "post_type": _strip_and_nullify_nan,
                "post_name": _strip_and_nullify_nan,
                "total_sales": to_double,
                "average_rating": to_double,
                "rating_count": to_long,
                "post_date": to_timestamp_lenient,
                "post_modified": to_timestamp_lenient,
            },
            validate_first=False,
            best_seller_wins=False,
        ),
        "link": replace(
            _with_casts(_LINK, id_web=_strip_and_nullify_nan), validate_first=False
        ),
    },
    premium_rule=PremiumRule(),
)

GATED = Preset(
    name="gated",
    sources={
        "erp": _ERP,
        "web": replace(
            _WEB,
            casts={
                "sku": _strip_and_nullify_placeholders,
                "post_title": _strip_and_nullify_placeholders,
                "post_type": strip_text,
                "total_sales": to_double,
            },
            keeps_every_column=True,
        ),
        "link": _with_casts(_LINK, id_web=_strip_after_null_check),
    },
    premium_rule=PremiumRule(fence_factor=None, sample_deviation=True),
    keeps_negatives=True,
)

PRESETS = (RANKED, FIRST_SEEN, GATED)
