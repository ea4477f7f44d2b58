"""Fixed values the records depend on: sentinel texts, limits, the page container and cleaning patterns.

They are kept together because stored records and downstream reports compare against them
exactly; change them only together with the data they describe.
"""

# Sentinels stored in the URL and lyrics fields when an ingest step fails (note the two
# different capitalisations of "not found").
URL_NOT_FOUND = "Not Found"
LYRICS_NOT_FOUND = "Not found"
NO_CONTAINER = "Could not find lyrics container on page."
HTTP_ERROR_PREFIX = "HTTP error occurred while scraping: "
SCRAPE_ERROR_PREFIX = "An error occurred while scraping: "

# Catalogue listings: only the first 50 items are read, and albums come from this release group.
LISTING_LIMIT = 50
ALBUM_GROUP = "album"

# The element that holds the lyrics on a page: <div data-lyrics-container="true">.
CONTAINER_TAG = "div"
CONTAINER_ATTR = "data-lyrics-container"
CONTAINER_VALUE = "true"

# Cleaning: text starts at the first section marker and keeps at most 100,000 code points;
# everything but word characters, white space and the apostrophe is deleted; white-space runs
# become one space.
MARKER = "["
MAX_LYRICS_CHARS = 100_000
ASCII_DELETE_PATTERN = r"([\w\s']++)|[^\w\s']++"
ASCII_SPACE_RUN = r"\s+"
