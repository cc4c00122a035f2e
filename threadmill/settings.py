"""Default values for the predefined queries. The jobs and operators accept all of them as arguments."""

from datetime import date

# Base URL of the listing pages, and URL of the archive directory on that host.
BASE_URL = "https://example.org"
DOWNLOAD_URL = "https://example.org/download/dump"

# A manifest batch stops before the first name that starts with this prefix.
STOP_PREFIX = "h"

# Snapshot dates of the dump in the loaded tables and of the newer dump in the XML lines.
LOADED_DUMP_DATE = date(2024, 3, 31)
NEWER_DUMP_DATE = date(2024, 6, 30)
