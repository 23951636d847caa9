"""URL builders for the marketplace's geo and search services."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, replace, url_encode

from rankshelf.functions import ColumnOrName, as_column

# Placeholders in the reserved `.invalid` domain. Live jobs are given the real endpoints.
GEO_URL = "https://geo.invalid/v1"
SEARCH_URL = "https://search.invalid/v1"

# The URL formats that the services expect. The arguments are the base URL followed by latitude,
# longitude and city (geo), or by page, phrase and the city's parameters (search).
GEO_FORMAT = "%s?latitude=%s&longitude=%s&address=%s"
SEARCH_FORMAT = (
    "%s?ab_testing=false&ab_vector_qi_from=vec_search_new_model&inheritFilters=false&lang=ru"
    "&page=%d&query=%s&resultset=catalog&sort=popular&suppressSpellcheck=false&uclusters=0&%s"
)

# Differences between HTML form encoding, which `url_encode` implements, and RFC 3986.
FORM_TO_PERCENT_ENCODING = {"+": "%20", "*": "%2A", "%7E": "~"}


def remove_spaces_and_newlines(text: ColumnOrName) -> Column:
    """Remove spaces and newlines, matching how the text appears in a search URL."""
    return replace(replace(text, lit(" ")), lit("\n"))


def percent_encode(text: ColumnOrName) -> Column:
    """Percent-encode text per RFC 3986: every UTF-8 byte except letters, digits and `-._~` becomes `%XX`."""
    encoded = url_encode(text)
    for form_encoded, percent_encoded in FORM_TO_PERCENT_ENCODING.items():
        encoded = replace(encoded, lit(form_encoded), lit(percent_encoded))
    return encoded


def has_unsafe_url_chars(text: ColumnOrName) -> Column:
    """Check whether the text contains a character that has special meaning in a URL unless escaped."""
    return as_column(text).rlike("[&#+%]")


def geo_url(
    base_url: str, latitude: ColumnOrName, longitude: ColumnOrName, city: ColumnOrName
) -> Column:
    """Build the request URL for a city's search parameters."""
    return format_string(
        GEO_FORMAT, lit(base_url), latitude, longitude, percent_encode(city)
    )


def search_url(
    base_url: str, page: ColumnOrName, phrase: ColumnOrName, xinfo: ColumnOrName
) -> Column:
    """Build the request URL for one result page. Spaces and newlines are removed and nothing is escaped."""
    return remove_spaces_and_newlines(
        format_string(SEARCH_FORMAT, lit(base_url), page, phrase, xinfo)
    )
