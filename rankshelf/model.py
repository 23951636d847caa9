"""Data model shared by all jobs: keys, constants and input table schemas.

A *run* is one hourly collection, identified by its start time (`created_at`, Moscow local time). A
*search* is one query in one city in one run, and a *request* is one result page of a search. A *slot* is
one rank in a search. A *product* is a brand and a title; a *placement* is a product for one query in
one city. An *impression* is one row of the `positions` history: a tracked product observed in a slot.
"""

RUN_KEY = ("created_at",)
SEARCH_KEY = ("created_at", "city", "query")
REQUEST_KEY = (*SEARCH_KEY, "page")
SLOT_KEY = (*SEARCH_KEY, "position")
LOOKUP_KEY = ("created_at", "city")
PRODUCT_KEY = ("brand", "name")
PLACEMENT_KEY = (*PRODUCT_KEY, "query", "city")
IMPRESSION_COLUMNS = (
    "name",
    "brand",
    "position",
    "price",
    "created_at",
    "query",
    "city",
)

PAGE_DEPTH = 2
CARDS_PER_PAGE = 100
SLOTS_PER_SEARCH = PAGE_DEPTH * CARDS_PER_PAGE
TOP_TEN = 10
NO_PRICE = -1
HTTP_OK = 200
HTTP_THROTTLED = 429

SCHEMAS = {
    "positions": (
        "name string, brand string, position int, price int, created_at timestamp_ntz, "
        "query string, city string"
    ),
    "search_responses": (
        "response_id bigint, created_at timestamp_ntz, city string, query string, page int, "
        "status int, body string, error string, fetched_at timestamp_ntz"
    ),
    "geo_responses": (
        "lookup_id bigint, created_at timestamp_ntz, city string, status int, body string, error string"
    ),
    "gazetteer": "city string, latitude double, longitude double",
    "watch_cities": "city string",
    "watch_queries": "query string",
    "watch_brands": "brand string",
    "run_logs": "worker_id bigint, file_name string, line_no int, line string",
    "ad_campaigns": (
        "campaign_id bigint, brand string, name string, query string, city string, "
        "starts_at timestamp_ntz, ends_at timestamp_ntz, spend bigint"
    ),
}
