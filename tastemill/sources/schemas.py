"""Schemas for the input tables and for the input and output CSV files."""

_DELIVERED_FILE_SCHEMA = "file_id bigint, written_at timestamp, content string"

SCHEMAS = {
    "anime_catalog": (
        "anime_id bigint, name string, english_name string, genres string, studios string, "
        "type string"
    ),
    "ratings": "user_id bigint, anime_id bigint, rating int",
    "personal_ratings": "user_id bigint, anime_id bigint, rating string",
    "target_users": "user_id bigint",
    "rating_feed": (
        "event_id bigint, user_id bigint, anime_id bigint, rating int, rated_at timestamp, "
        "received_at timestamp"
    ),
    "api_responses": (
        "response_id bigint, anime_id bigint, fetched_at timestamp, status_code int, body string"
    ),
    "catalog_files": _DELIVERED_FILE_SCHEMA,
    "rating_files": _DELIVERED_FILE_SCHEMA,
    "personal_files": _DELIVERED_FILE_SCHEMA,
    "pick_files": (
        "file_id bigint, export_id bigint, folder string, file_name string, content string"
    ),
}

# The columns of the catalog, rating and recommendation CSV files, in file order.
CATALOG_HEADER = (
    "ID",
    "Name",
    "English name",
    "Genres",
    "Studios",
    "Type",
    "Episodes",
    "Aired",
)
RATING_COLUMNS = ("user_id", "anime_id", "rating")
PICK_COLUMNS = ("anime_id", "name", "english_name", "rating")

# Maps catalog CSV headers to table column names.
CATALOG_COLUMN_MAPPING = {
    "ID": "anime_id",
    "Name": "name",
    "English name": "english_name",
    "Genres": "genres",
    "Studios": "studios",
    "Type": "type",
}

# Maps each content type with a recommendation list to its output directory, series first.
LIST_FOLDERS = {"TV": "series", "Movie": "peliculas"}
