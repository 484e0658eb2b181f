"""Column expressions shared by the operators (all Spark SQL built-ins)."""

from tabletalk.functions.dates import (created_at, day_parts, local_day, parse_day,
                                       short_date, text_day_bounds)
from tabletalk.functions.text import (clean_location, embed_url, like_term, mentions_term,
                                      or_placeholder)
from tabletalk.functions.numbers import engagement

__all__ = ["created_at", "day_parts", "local_day", "parse_day", "short_date",
           "text_day_bounds", "clean_location", "embed_url", "like_term", "mentions_term",
           "or_placeholder", "engagement"]
