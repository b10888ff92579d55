"""Business rules of the mailing jobs, in one frozen object.

Every threshold the jobs depend on lives here so that a run is fully described
by its ``Rules``: the clock, which installments count, which campaigns are
excluded, which outcomes block calls and for how long, how phones are cleaned
and how many are listed.
"""

from __future__ import annotations

import dataclasses
from datetime import date, datetime, timedelta

# Run clock used when neither an argument nor the ``calllists.as_of`` session
# setting names one, so that reruns over the same tables give the same lists.
DEFAULT_AS_OF = datetime(2025, 1, 31, 12, 0, 0)

# Campaigns that never receive a call list.
EXCLUDED_CAMPAIGNS = (12, 16, 20, 35, 38, 42, 44, 47, 48, 49, 64, 65)

# Installment origins that are collectable ('C', 'I') and the origin that marks
# a payment agreement ('A'). Case and spaces matter unless a collation says otherwise.
COLLECTABLE_ORIGINS = ("C", "I")
AGREEMENT_ORIGIN = "A"
OPEN_STATUS = 0

# Collation of sources whose database ignores trailing spaces when it compares text.
TRAILING_SPACES_IGNORED = "UTF8_BINARY_RTRIM"

# Contact outcome codes that block new calls, and how far back they count.
BLOCKING_OUTCOMES = (56, 57, 58, 59)
LOOKBACK_DAYS = 7

# Aging buckets: upper bound in days (inclusive) and label; above the last bound
# the overflow label applies.
AGING_BUCKETS = (
    (90, "1. Até 90 dias"),
    (180, "2. 91 a 180 dias"),
    (360, "3. 181 a 360 dias"),
    (720, "4. 361 a 720 dias"),
)
AGING_OVERFLOW = "5. Acima de 720 dias"

# A cleaned phone needs at least this many digits; a mailing row lists at most
# this many phones.
MIN_PHONE_DIGITS = 10
PHONE_SLOTS = 20


@dataclasses.dataclass(frozen=True)
class Rules:
    """Parameters of one mailing run.

    ``collation`` names the Spark collation by which installment origins are tested and
    names and documents are grouped; by default they are compared byte by byte.
    """

    as_of: datetime = DEFAULT_AS_OF
    excluded_campaigns: tuple[int, ...] = EXCLUDED_CAMPAIGNS
    collectable_origins: tuple[str, ...] = COLLECTABLE_ORIGINS
    agreement_origin: str = AGREEMENT_ORIGIN
    open_status: int = OPEN_STATUS
    blocking_outcomes: tuple[int, ...] = BLOCKING_OUTCOMES
    lookback_days: int = LOOKBACK_DAYS
    aging_buckets: tuple[tuple[int, str], ...] = AGING_BUCKETS
    aging_overflow: str = AGING_OVERFLOW
    min_phone_digits: int = MIN_PHONE_DIGITS
    phone_slots: int = PHONE_SLOTS
    collation: str | None = None

    @property
    def lookback_start(self) -> datetime:
        """First instant whose outcomes still block calls (inclusive)."""
        return self.as_of - timedelta(days=self.lookback_days)

    @property
    def run_date(self) -> date:
        return self.as_of.date()

    @property
    def run_date_text(self) -> str:
        return self.as_of.strftime("%Y-%m-%d")

    def with_as_of(self, as_of: datetime) -> Rules:
        return dataclasses.replace(self, as_of=as_of)


def rules_for(spark, as_of: datetime | None = None) -> Rules:
    """Rules for a run: explicit ``as_of``, else the session's ``calllists.as_of``."""
    if as_of is None:
        configured = spark.conf.get("calllists.as_of", None)
        as_of = datetime.fromisoformat(configured) if configured else DEFAULT_AS_OF
    return Rules(as_of=as_of)
