"""Column lists of the listings data model.

These names fix which raw columns the cleaning keeps, drops and converts.
"""

# Columns the cleaning drops before anything else: free text, links and location.
UNUSED_COLUMNS = ("reviews", "description", "region_url", "image_url", "url", "lat", "long")

# Columns converted to 32-bit integers after incomplete rows are removed, in order.
INTEGER_COLUMNS = ("price", "sqfeet", "cats_allowed", "dogs_allowed", "beds", "baths")

# Columns every report needs; cleaning fails naming the first one absent.
REQUIRED_COLUMNS = ("region", "state", "type") + INTEGER_COLUMNS

# The four property types the type reports count, as output column -> exact type text.
TYPE_BUCKETS = {
    "apartment_count": "apartment",
    "condo_count": "condo",
    "duplex_count": "duplex",
    "house_count": "house",
}

# The bedroom buckets the bedroom reports count, as output column -> bedrooms.
BED_BUCKETS = {f"beds_{n}": n for n in range(5)}

# Region key derived from the raw region text.
REGION_KEY = "region_first"
