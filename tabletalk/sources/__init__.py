"""Readers for stored tables, raw JSON-lines feeds and stored service replies."""

from tabletalk.sources.tables import read_table
from tabletalk.sources.feeds import (parse_account_lines, parse_post_lines, read_accounts,
                                     read_feed_text, read_posts,
                                     rejected_account_lines, rejected_post_lines, valid_accounts,
                                     valid_posts)
from tabletalk.sources.replies import build_gazetteer, build_status_texts

__all__ = ["read_table", "read_feed_text", "read_posts", "read_accounts", "parse_account_lines", "parse_post_lines", "rejected_account_lines",
           "rejected_post_lines", "valid_accounts", "valid_posts", "build_gazetteer",
           "build_status_texts"]
