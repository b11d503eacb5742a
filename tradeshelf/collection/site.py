"""Site-specific crawl configuration. Pass a custom :class:`SiteConfig` to crawl a different marketplace."""

from dataclasses import dataclass, field

from tradeshelf.collection.markup import Selector

# Product card selectors for the site's known layouts, most specific first.
CARD_SELECTORS = (
    Selector("div", class_name="prd-card"),
    Selector("li", class_name="listing"),
    Selector("div", class_name="product-item"),
    Selector("div", class_part="prod"),
    Selector("div", class_part="listing"),
)

# Known selectors for each card field. The title must come first because its element may supply the link.
FIELD_SELECTORS = {
    "title": (
        Selector("a", class_name="prd-name"),
        Selector("h2"),
        Selector("h3"),
        Selector(class_name="product-title"),
        Selector("a", attribute="title"),
    ),
    "price_raw": (
        Selector(class_name="price"),
        Selector(class_name="prd-price"),
        Selector("span", class_part="price"),
    ),
    "supplier": (
        Selector(class_name="comp-name"),
        Selector(class_name="supplier"),
        Selector(class_name="company-name"),
    ),
    "location": (
        Selector(class_name="location"),
        Selector(class_name="loc"),
        Selector("span", class_part="loc"),
    ),
}


@dataclass(frozen=True)
class SiteConfig:
    """URLs and selectors for a site. ``search_url`` is formatted with the search term and page number."""

    search_url: str = "https://dir.market.example/search?ss=%s&page=%d"
    pages_per_term: int = 3
    link_root: str = "https://www.market.example"
    currency: str = "INR"
    source: str = "market_live"
    card_selectors: tuple[Selector, ...] = CARD_SELECTORS
    field_selectors: dict[str, tuple[Selector, ...]] = field(
        default_factory=FIELD_SELECTORS.copy
    )


DEFAULT_SITE = SiteConfig()
