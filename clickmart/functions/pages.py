"""Expressions that classify shop pages by `page_url_path`."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, lit, replace

# The shop's URL layout: the product path prefix, the product name prefix, and the home and checkout pages.
PRODUCT_PREFIX = "/product"
PRODUCT_NAME_PREFIX = "/product_"
HOME = "/home"
CART = "/cart"
PAYMENT = "/payment"
CONFIRMATION = "/confirmation"

# Funnel columns: product pages first, then one column per exact-match page.
_EXACT_MATCH_PAGES = {
    "home_page": HOME,
    "cart_page": CART,
    "payment_page": PAYMENT,
    "confirm_page": CONFIRMATION,
}
FUNNEL_COLUMNS = ("product_page", *_EXACT_MATCH_PAGES)


def is_product() -> Column:
    """Check whether the page is a product page. The prefix has no underscore, so `/products` also matches."""
    return col("page_url_path").startswith(PRODUCT_PREFIX)


def is_page(path: str) -> Column:
    """Check whether the page path equals `path`. The comparison is case- and whitespace-sensitive."""
    return col("page_url_path") == path


def is_confirmation() -> Column:
    """Check whether the page is the order confirmation, which is the only purchase signal."""
    return is_page(CONFIRMATION)


def product_name() -> Column:
    """Extract the product name shown in reports from the page path."""
    return replace("page_url_path", lit(PRODUCT_NAME_PREFIX), lit(""))


def funnel_conditions() -> dict[str, Column]:
    """Map each of `FUNNEL_COLUMNS` to the predicate that matches its pages."""
    return {"product_page": is_product()} | {
        name: is_page(path) for name, path in _EXACT_MATCH_PAGES.items()
    }


def funnel_counts() -> list[Column]:
    """Return aggregates that count page views for each of `FUNNEL_COLUMNS`."""
    return [
        count_if(condition).alias(name)
        for name, condition in funnel_conditions().items()
    ]
