"""Business rule defaults. Operators take these as default arguments, so each can be overridden."""

# Filler and sales words excluded from term reports.
STOPWORDS = tuple("""
    and are available call contact delivery etb for free from has have info information more
    new now order our please price that the this was were will with you your
    """.split())

# (channel name substring, channel type) rules. The first match wins.
CHANNEL_RULES = (
    ("pharma", "Pharmaceutical"),
    ("cosmet", "Cosmetics"),
    ("chem", "Medical"),
    ("lobelia", "Cosmetics"),
    ("tikvah", "Pharmaceutical"),
)
CHANNEL_TYPES = ("Pharmaceutical", "Cosmetics", "Medical")
FALLBACK_CHANNEL_TYPE = "Medical"

# Detector classes that count as a person or as a product when an image is categorized.
PERSON_CLASSES = ("person",)
PRODUCT_CLASSES = tuple(
    "bottle cup bowl vase book scissors toothbrush handbag backpack suitcase".split()
)
IMAGE_CATEGORIES = ("promotional", "product_display", "lifestyle", "other")

# Boxes below this confidence are dropped. An image with no boxes left is stored as NO_OBJECT.
CONFIDENCE_THRESHOLD = 0.35
NO_OBJECT = "none"

# Image path prefix used in posts, and the file extensions of images to score.
IMAGE_ROOT = "data/raw/images"
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "webp")

# File extensions to load from the lake.
LAKE_EXTENSIONS = ("json",)

# Number of most recent posts to land per channel per day.
POSTS_PER_FETCH = 100

# Limits on report requests.
MAX_REPORT_ROWS = 100
SEARCH_RESULTS = 20
MIN_SEARCH_LENGTH = 2
