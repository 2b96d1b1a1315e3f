"""Default editions, dates and sizes for the jobs."""

from datetime import date

from tomelens.functions.dates import DateRange

# Dumps and page views come from one edition; categories, revisions and top lists are fetched from another.
DUMP_PROJECT = "simple"
LOOKUP_PROJECT = "en"

ALL_ACCESS = "all-access"
ALL_AGENTS = "all-agents"

DUMP_DATE = date(2024, 12, 1)
TREND_DATE = date(2024, 12, 1)
REPORT_PERIOD = DateRange(date(2024, 12, 1), date(2024, 12, 31))
HALF_YEAR_DAYS = 180
HALF_YEAR = DateRange.trailing(REPORT_PERIOD.last, HALF_YEAR_DAYS)

# Uncompressed size of a chunk file: 150 MiB.
CHUNK_BYTES = 157_286_400
# The predefined queries reduce the chunk size so that a small dump still yields about this many chunks.
MIN_CHUNKS = 20

# Maximum number of revisions the API returns per response.
SERVICE_LIST_LIMIT = 500

# View events that arrive more than this many hours late are excluded from the streaming totals.
LATE_HOURS = 48

TOP_CATEGORY = "Category:Everything"

# Candidate labels for zero-shot topic classification.
TOPICS = (
    "technology",
    "science",
    "history",
    "art",
    "sports",
    "politics",
    "education",
    "medicine",
    "business",
    "culture",
    "literature",
    "health",
    "finance",
    "law",
    "music",
    "engineering",
    "mathematics",
    "environment",
    "philosophy",
    "economics",
    "media",
    "psychology",
    "geography",
    "agriculture",
    "space",
    "sociology",
)
