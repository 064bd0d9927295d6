"""Column expressions for cleaning, typing, keys and calendars."""

from dimforge.functions.text import (
    as_column, blank_to_null, encode, encode_list, fill_null, hash_key, name_key, recode,
    region_suffix, round_coordinate, signed_coordinate, split_field, strip_space, to_number, to_whole_number,
    truncate_to_width, unescape_quotes, unquote, user_id,
)
from dimforge.functions.time import (
    SAS_EPOCH, calendar_parts, from_epoch_millis, from_epoch_whole_seconds, from_sas_days,
    parse_date, replace_sentinel, truncate_to_second, weekday, year_month_from_text,
)

__all__ = [
    "as_column", "blank_to_null", "encode", "encode_list", "fill_null", "hash_key", "name_key",
    "recode", "region_suffix", "round_coordinate", "signed_coordinate", "split_field", "strip_space", "to_number",
    "to_whole_number", "truncate_to_width", "unescape_quotes", "unquote", "user_id",
    "SAS_EPOCH", "calendar_parts", "from_epoch_millis", "from_epoch_whole_seconds",
    "from_sas_days", "parse_date", "replace_sentinel", "truncate_to_second", "weekday",
    "year_month_from_text",
]
