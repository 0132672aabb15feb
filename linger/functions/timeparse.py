"""Event-time text to epoch milliseconds.

Sensors write the sighting time as text in one of six forms depending on their
firmware. Each form is recognised by a regular expression first and only then
parsed, so a text never goes through a failing parse, and the parse carries
its own zone so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HMS = r"\d{1,2}:\d{1,2}:\d{1,2}"
_WEEKDAY = r"[A-Z][a-z]{2}"
_MONTH = r"[A-Z][a-z]{2}"

# The accepted forms: (shape of the whole text, Spark datetime pattern applied
# after the weekday is cut off). Text without a zone is read as UTC.
TIME_FORMS = (
    # 2026/03/05 10:00:07
    (rf"^\d{{4}}/\d{{2}}/\d{{2}} {_HMS}$", "yyyy/MM/dd H:m:s", True),
    # 3/5/2026 10:00:07
    (rf"^\d{{1,2}}/\d{{1,2}}/\d{{4}} {_HMS}$", "M/d/yyyy H:m:s", True),
    # Thu Mar 5 10:00:07 2026
    (rf"^{_WEEKDAY} {_MONTH} \d{{1,2}} {_HMS} \d{{4}}$", "MMM d H:m:s yyyy", True),
    # Thu Mar 05 10:00:07 GMT 2026
    (rf"^{_WEEKDAY} {_MONTH} \d{{1,2}} {_HMS} GMT \d{{4}}$", "MMM d H:m:s 'GMT' yyyy", True),
    # Thu, 05 Mar 2026 10:00:07 GMT
    (rf"^{_WEEKDAY}, \d{{1,2}} {_MONTH} \d{{4}} {_HMS} GMT$", "d MMM yyyy H:m:s 'GMT'", True),
    # 05 Mar 2026 18:00:07 +0800
    (rf"^\d{{1,2}} {_MONTH} \d{{4}} {_HMS} [+-]\d{{4}}$", "d MMM yyyy H:m:s Z", False),
)


def event_time_ms(text: Column | str) -> Column:
    """Epoch milliseconds of a time text, or null when no accepted form matches.

    Impossible dates such as February 30 or month 13 give null. The weekday is
    not checked against the date.
    """
    t = F.col(text) if isinstance(text, str) else text
    no_weekday = F.regexp_replace(t, rf"^{_WEEKDAY},? ", "")
    result = None
    for shape, pattern, utc in TIME_FORMS:
        body = F.concat(no_weekday, F.lit(" +0000")) if utc else no_weekday
        fmt = pattern + " Z" if utc else pattern
        parsed = F.unix_millis(F.try_to_timestamp(body, F.lit(fmt)))
        result = F.when(t.rlike(shape), parsed) if result is None else result.when(t.rlike(shape), parsed)
    return result
