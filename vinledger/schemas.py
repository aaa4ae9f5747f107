"""Columns of the three sources. Raw values are nullable strings; `plans.presets` defines the casts."""

ROW_NO_COL = "row_no"
MONTH_COL = "export_month"

SOURCES = ("erp", "web", "link")
KEY_COLUMNS = {"erp": "product_id", "web": "sku", "link": "product_id"}

ERP_VALUE_COLUMNS = ("onsale_web", "price", "stock_quantity", "stock_status")

# Product attribute columns in the web source.
WEB_VALUE_COLUMNS = (
    "post_title",
    "post_status",
    "post_type",
    "total_sales",
    "average_rating",
    "rating_count",
    "tax_status",
    "tax_class",
    "post_date",
    "post_modified",
    "post_name",
)

# Pass-through columns in the web source.
WEB_EXTRA_COLUMNS = (
    "is_virtual",
    "downloadable",
    "post_author",
    "post_date_gmt",
    "post_modified_gmt",
    "post_excerpt",
    "post_content",
    "post_content_filtered",
    "comment_status",
    "comment_count",
    "ping_status",
    "post_parent",
    "menu_order",
    "guid",
    "post_mime_type",
    "shipping_class",
)

COLUMNS = {
    "erp": ("product_id", *ERP_VALUE_COLUMNS),
    "web": ("sku", *WEB_VALUE_COLUMNS, *WEB_EXTRA_COLUMNS),
    "link": ("product_id", "id_web"),
}

# Columns required to reconcile each source.
REQUIRED_COLUMNS = {
    "erp": COLUMNS["erp"],
    "web": ("sku", "post_title", "post_status", "post_type", "total_sales"),
    "link": COLUMNS["link"],
}
