"""Schemas of the tables the package reads and writes."""

from pyspark.sql import types as T

# Typed target table: one row per result url.
APPLICANT_COLUMNS = [
    ("p_id", T.LongType()),
    ("program", T.StringType()),
    ("comments", T.StringType()),
    ("date_added", T.DateType()),
    ("url", T.StringType()),
    ("status", T.StringType()),
    ("term", T.StringType()),
    ("us_or_international", T.StringType()),
    ("gpa", T.DoubleType()),
    ("gre", T.DoubleType()),
    ("gre_v", T.DoubleType()),
    ("gre_aw", T.DoubleType()),
    ("degree", T.StringType()),
    ("llm_generated_program", T.StringType()),
    ("llm_generated_university", T.StringType()),
]
APPLICANTS = T.StructType([T.StructField(n, t, True) for n, t in APPLICANT_COLUMNS])
APPLICANT_NAMES = [n for n, _ in APPLICANT_COLUMNS]
# The fourteen mapped columns (everything but the surrogate key).
RECORD_NAMES = APPLICANT_NAMES[1:]
TEXT_COLUMNS = ["program", "comments", "url", "status", "term", "us_or_international", "degree",
                "llm_generated_program", "llm_generated_university"]
SCORE_COLUMNS = ["gpa", "gre", "gre_v", "gre_aw"]

# Fourteen text fields of a parsed listing row, missing values as ''.
PAGE_RECORD_FIELDS = ["program", "university", "comments", "date_added", "overview_url",
                      "applicant_status", "status_date", "start_term", "citizenship", "gre_general",
                      "gre_verbal", "gre_aw", "degree_level", "gpa"]

# Nine keys of a record of the older fixed-position listing parser, in output order.
PAGE_RECORD_V1_KEYS = ["program", "comments", "date_added", "url", "status", "term",
                       "US/International", "GPA", "Degree"]

WATERMARKS = T.StructType([
    T.StructField("source", T.StringType(), False),
    T.StructField("last_seen", T.StringType(), True),
    T.StructField("updated_at", T.TimestampType(), True),
])

# Site the relative result links of listing pages point into.
RESULT_SITE = "https://survey.example.org"
DEFAULT_SOURCE = "applicant_data_json"
