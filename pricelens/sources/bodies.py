"""Declared schemas of landed response bodies.

Bodies are parsed with ``from_json`` against these fixed schemas, never by
inference. Leaves that the marketplace sometimes sends with the wrong type
(numbers as text such as ``12%``) are declared ``string`` and cast strictly
later, so that one dirty field cannot void its neighbours. Only the fields a
job reads are declared; Spark skips the rest while parsing.
"""

from __future__ import annotations

from dataclasses import dataclass

SEARCH_PRODUCT = (
    "struct<id: string, name: string, price: string, originalPrice: string, "
    "discountPercentage: string, countReview: string, url: string, "
    "shop: struct<shopId: string, name: string, city: string, isOfficial: boolean>>"
)
RELATED_PRODUCT = (
    "struct<id: string, name: string, price: string, countReview: string, url: string, "
    "shop: struct<name: string, city: string, isOfficial: boolean>>"
)
SEARCH_BODY = (
    "data struct<ace_search_product_v4: struct<data: struct<"
    f"products: array<{SEARCH_PRODUCT}>, "
    f"related: struct<otherRelated: array<struct<keyword: string, url: string, product: array<{RELATED_PRODUCT}>>>>"
    ">>>"
)

DETAIL_BODY = (
    "data struct<pdpGetLayout: struct<name: string, components: array<struct<name: string, type: string, "
    "data: array<struct<name: string, price: struct<value: string>, stock: struct<value: string>, "
    "children: array<struct<productName: string, price: string, stock: struct<stock: string>>>>>>>>>"
)

TREE_LEAF = "struct<id: string, name: string, url: string>"
TREE_BODY = (
    "data struct<CategoryAllList: struct<categories: array<struct<id: string, identifier: string, name: string, "
    f"child: array<struct<id: string, name: string, url: string, child: array<{TREE_LEAF}>>>>>>>"
)

FACET_BODY = (
    "data struct<dynamicAttribute: struct<data: struct<filter: array<struct<title: string, "
    "options: array<struct<name: string, key: string, value: string>>>>>>>"
)

CATEGORY_BODY = (
    "data struct<CategoryProducts: struct<count: string, data: array<struct<id: string, name: string, url: string, "
    "price: string, priceInt: string, original_price: string, countReview: string, discountPercentage: string, "
    "rating: string, shop: struct<id: string, name: string, location: string>>>>>"
)

SHOWCASE_BODY = (
    "data struct<shopShowcasesByShopID: struct<result: array<struct<id: string, title: string, type: string>>>>"
)

# Only the paging link of a shop page, for finding each showcase's last page.
SHOP_PAGE_LINKS = "data struct<GetShopProduct: struct<links: struct<next: string>>>"

SHOP_PAGE_BODY = (
    "data struct<GetShopProduct: struct<links: struct<prev: string, next: string>, data: array<struct<"
    "product_id: string, name: string, product_url: string, price: struct<text_idr: string>, "
    "campaign: struct<discounted_percentage: string, original_price_fmt: string, start_date: string, end_date: string>, "
    "stats: struct<reviewCount: string, rating: string>, "
    "label_groups: array<struct<position: string, title: string, type: string>>>>>>"
)


@dataclass(frozen=True)
class ResponseTable:
    """A table of landed responses: its name, request key columns, body schema
    and the path that must be present for a body to count as a reply."""

    name: str
    keys: tuple[str, ...]
    body_schema: str
    data_path: str


RESPONSE_TABLES = {
    t.name: t
    for t in (
        ResponseTable("search_responses", ("product_id", "keyword"), SEARCH_BODY, "data.ace_search_product_v4.data"),
        ResponseTable("detail_responses", ("url",), DETAIL_BODY, "data.pdpGetLayout"),
        ResponseTable("facet_responses", ("category_id",), FACET_BODY, "data.dynamicAttribute.data"),
        ResponseTable("category_responses", ("category_id", "brand_value"), CATEGORY_BODY, "data.CategoryProducts"),
        ResponseTable("showcase_responses", ("shop_id",), SHOWCASE_BODY, "data.shopShowcasesByShopID"),
        ResponseTable("shop_page_responses", ("shop_id", "showcase_id", "page"), SHOP_PAGE_BODY, "data.GetShopProduct"),
        ResponseTable("category_tree", ("run_id",), TREE_BODY, "data.CategoryAllList"),
    )
}
