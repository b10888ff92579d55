"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes one job's result over the operational tables registered
as views under their own names, at the default run clock 2025-01-31 12:00:00.
The SQL is written independently of the DataFrame plans - correlated
``EXISTS``, long-form joins, window functions and a slot-wise maximum instead
of arrays - so that tests comparing the two check the plans.
"""

from __future__ import annotations

AS_OF = "2025-01-31 12:00:00"
EXCLUDED = "12, 16, 20, 35, 38, 42, 44, 47, 48, 49, 64, 65"
DIGITS = "regexp_replace({}, '[^0-9]', '', 'g')"


def _digits(expr: str) -> str:
    return DIGITS.format(expr)


def _clean(expr: str) -> str:
    d = _digits(f"coalesce({expr}, '')")
    return f"CASE WHEN length({d}) >= 10 THEN {d} ELSE '' END"


def _aging(days: str) -> str:
    return (
        f"CASE WHEN {days} <= 90 THEN '1. Até 90 dias' "
        f"WHEN {days} <= 180 THEN '2. 91 a 180 dias' "
        f"WHEN {days} <= 360 THEN '3. 181 a 360 dias' "
        f"WHEN {days} <= 720 THEN '4. 361 a 720 dias' "
        f"ELSE '5. Acima de 720 dias' END"
    )


USABLE = "coalesce(is_inactive, 0) <> 1 AND number IS NOT NULL AND rtrim(number) <> ''"
CLASS = (
    "CASE WHEN coalesce(is_primary, 0) = 1 THEN 'primary' "
    "WHEN coalesce(is_primary, 0) = 0 THEN 'secondary' END"
)
STRICT = "is_inactive IS NOT NULL AND is_inactive <> 1 AND number IS NOT NULL AND rtrim(number) <> ''"
STRICT_CLASS = "CASE WHEN is_primary = 1 THEN 'primary' WHEN is_primary = 0 THEN 'secondary' END"


def _eligible(as_of: str = AS_OF) -> str:
    return f"""eligible AS (
  SELECT i.* FROM installments i
  WHERE i.status = 0 AND i.due_at < TIMESTAMP '{as_of}' AND i.origin IN ('C', 'I')
    AND i.campaign_id IS NOT NULL AND i.campaign_id NOT IN ({EXCLUDED})
    AND NOT EXISTS (SELECT 1 FROM installments a
                    WHERE a.debtor_id = i.debtor_id AND a.origin = 'A' AND a.status = 0))"""


OWNER = """owner AS (
  SELECT person_id, campaign_id, operator_id FROM (
    SELECT person_id, campaign_id, operator_id,
           ROW_NUMBER() OVER (PARTITION BY person_id, campaign_id ORDER BY assignment_id) AS rn
    FROM assignments) t
  WHERE rn = 1)"""


def _positions(as_of: str = AS_OF, negotiator: bool = False) -> str:
    """CTEs ending in ``positions`` (and ``eligible``)."""
    neg_col = ", op.name AS negotiator_name" if negotiator else ""
    neg_join = (
        "\n  LEFT JOIN owner o ON o.person_id = e.debtor_id AND o.campaign_id = e.campaign_id"
        "\n  LEFT JOIN operators op ON op.operator_id = o.operator_id"
        if negotiator
        else ""
    )
    neg_group = ", op.name" if negotiator else ""
    neg_out = ", negotiator_name" if negotiator else ""
    owner = f"{OWNER},\n" if negotiator else ""
    return f"""{owner}{_eligible(as_of)},
grouped AS (
  SELECT c.name AS campaign_name, cr.name AS creditor_name, d.document, d.name, e.debtor_id{neg_col},
         MIN(e.due_at) AS oldest_due
  FROM eligible e
  JOIN persons d ON d.person_id = e.debtor_id
  LEFT JOIN persons cr ON cr.person_id = e.creditor_id
  LEFT JOIN campaigns c ON c.campaign_id = e.campaign_id{neg_join}
  GROUP BY c.name, cr.name, d.document, d.name, e.debtor_id{neg_group}),
aged AS (
  SELECT *, CAST(CAST(TIMESTAMP '{as_of}' AS DATE) - CAST(oldest_due AS DATE) AS INTEGER) AS days_overdue
  FROM grouped),
positions AS (
  SELECT campaign_name, creditor_name, document, name, debtor_id, oldest_due, days_overdue,
         {_aging("days_overdue")} AS aging_bucket{neg_out}
  FROM aged)"""


def _keys(as_of: str = AS_OF, symmetric: bool = False) -> str:
    key = _digits("document") if symmetric else "replace(replace(replace(document, '.', ''), '-', ''), '/', '')"
    return f"""skeys AS (
  SELECT DISTINCT {key} AS document_key FROM outcomes
  WHERE outcome_id IN (56, 57, 58, 59)
    AND occurred_at >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY)"""


def _kept(symmetric: bool = False) -> str:
    return f"""kept AS (
  SELECT * FROM positions p
  WHERE NOT EXISTS (SELECT 1 FROM skeys k
                    WHERE k.document_key IS NOT DISTINCT FROM {_digits("p.document")}))"""


RANKED = f"""ranked AS (
  SELECT contact_id, person_id, {CLASS} AS phone_class, concat_ws('', area_code, number) AS phone,
         CAST(ROW_NUMBER() OVER (PARTITION BY person_id, {CLASS}
                                 ORDER BY number, area_code NULLS FIRST, contact_id) AS INTEGER) AS phone_rank
  FROM contacts
  WHERE {USABLE} AND {CLASS} IS NOT NULL)"""


def _lists(source: str, keys: list[str]) -> str:
    """CTEs ``slots`` and ``lists`` over identities of ``source`` (a CTE name)."""
    k = ", ".join(f"s.{c}" for c in keys)
    return f"""slots AS (
  SELECT {k}, r.phone_class, r.phone_rank, MAX(r.phone) AS phone
  FROM {source} s JOIN ranked r ON r.person_id = s.debtor_id
  GROUP BY {k}, r.phone_class, r.phone_rank),
cleaned AS (
  SELECT *, {_clean("phone")} AS clean FROM slots),
lists AS (
  SELECT {", ".join(keys)},
         list(clean ORDER BY CASE WHEN phone_class = 'primary' THEN 0 ELSE 1 END, phone_rank)
           FILTER (WHERE clean <> '') AS phones
  FROM cleaned GROUP BY {", ".join(keys)})"""


def _null_safe(a: str, b: str, keys: list[str]) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in keys)


IDENTITY = ["campaign_name", "creditor_name", "document", "name"]
NEG_IDENTITY = IDENTITY + ["aging_bucket", "negotiator_name"]
PHONE_COLS = ",\n       ".join(f"coalesce(l.phones[{i}], '') AS telefone_{i}" for i in range(1, 21))


def _mailing(as_of: str = AS_OF, negotiator: bool = False) -> str:
    """CTEs ending in ``mailing``: the campaign or negotiator call list."""
    keys = NEG_IDENTITY if negotiator else IDENTITY
    neg = ",\n       i.negotiator_name AS negociador" if negotiator else ""
    cond = "i.campaign_name IS NOT NULL" + (" AND i.negotiator_name IS NOT NULL" if negotiator else "")
    return f"""{_positions(as_of, negotiator)},
{_keys(as_of)},
{_kept()},
{RANKED},
{_lists("kept", keys)},
identities AS (SELECT DISTINCT {", ".join(keys)} FROM kept),
mailing AS (
  SELECT i.document AS cod, i.document AS cpfcnpj_cliente, i.name AS nome_razao_social,
       i.campaign_name AS campanha,
       {PHONE_COLS}{neg}
  FROM identities i LEFT JOIN lists l ON {_null_safe("i", "l", keys)}
  WHERE {cond})"""


INSTALLMENT_COLS = "installment_id, debtor_id, creditor_id, campaign_id, status, origin, due_at"
OVERDUE = f"status = 0 AND due_at < TIMESTAMP '{AS_OF}' AND origin IN ('C', 'I')"

OVERDUE_INSTALLMENTS = f"SELECT {INSTALLMENT_COLS} FROM installments WHERE {OVERDUE}"

EXCLUDE_CAMPAIGNS = f"""SELECT {INSTALLMENT_COLS} FROM installments
WHERE {OVERDUE} AND campaign_id IS NOT NULL AND campaign_id NOT IN ({EXCLUDED})"""

KNOWN_DEBTORS = f"""SELECT {INSTALLMENT_COLS} FROM installments i
WHERE {OVERDUE} AND campaign_id IS NOT NULL AND campaign_id NOT IN ({EXCLUDED})
  AND EXISTS (SELECT 1 FROM persons p WHERE p.person_id = i.debtor_id)"""

WITHOUT_OPEN_AGREEMENT = f"""SELECT {INSTALLMENT_COLS} FROM installments i
WHERE {OVERDUE} AND campaign_id IS NOT NULL AND campaign_id NOT IN ({EXCLUDED})
  AND EXISTS (SELECT 1 FROM persons p WHERE p.person_id = i.debtor_id)
  AND NOT EXISTS (SELECT 1 FROM installments a
                  WHERE a.debtor_id = i.debtor_id AND a.origin = 'A' AND a.status = 0)"""

OPEN_AGREEMENT_DEBTORS = """SELECT debtor_id, COUNT(DISTINCT installment_id) AS open_installments,
       MIN(due_at) AS first_due, COUNT(DISTINCT campaign_id) AS campaigns
FROM installments WHERE origin = 'A' AND status = 0 GROUP BY debtor_id"""

DEBTOR_POSITIONS = f"WITH {_positions()}\nSELECT * FROM positions"

AGING_SUMMARY = f"""WITH {_positions()}
SELECT campaign_name, aging_bucket, COUNT(*) AS positions, COUNT(DISTINCT debtor_id) AS debtors,
       MIN(oldest_due) AS oldest_due
FROM positions GROUP BY campaign_name, aging_bucket"""

FIRST_OWNER = """SELECT person_id, campaign_id, assignment_id, operator_id, owners FROM (
  SELECT person_id, campaign_id, assignment_id, operator_id,
         COUNT(*) OVER (PARTITION BY person_id, campaign_id) AS owners,
         ROW_NUMBER() OVER (PARTITION BY person_id, campaign_id ORDER BY assignment_id) AS rn
  FROM assignments) t
WHERE rn = 1"""

ASSIGN_NEGOTIATOR = f"WITH {_positions(negotiator=True)}\nSELECT * FROM positions"

DROP_UNKEYED_ROWS = f"""WITH {_positions(negotiator=True)},
{_keys()},
{_kept()}
SELECT *, CASE WHEN campaign_name IS NULL THEN 'no_campaign' ELSE 'no_negotiator' END AS reason
FROM kept WHERE campaign_name IS NULL OR negotiator_name IS NULL"""

NEGOTIATOR_WORKLOAD = f"""WITH {_positions(negotiator=True)}
SELECT negotiator_name, aging_bucket, COUNT(*) AS positions, COUNT(DISTINCT debtor_id) AS debtors,
       COUNT(DISTINCT campaign_name) AS campaigns
FROM positions GROUP BY negotiator_name, aging_bucket"""

ENRICH_INSTALLMENTS = f"""WITH {OWNER}
SELECT i.installment_id, i.debtor_id, i.creditor_id, i.campaign_id, i.status, i.origin, i.due_at,
       c.name AS campaign_name, cr.name AS creditor_name, d.document AS debtor_document,
       d.name AS debtor_name, op.name AS negotiator_name
FROM installments i
LEFT JOIN campaigns c ON c.campaign_id = i.campaign_id
LEFT JOIN persons cr ON cr.person_id = i.creditor_id
LEFT JOIN persons d ON d.person_id = i.debtor_id
LEFT JOIN owner o ON o.person_id = i.debtor_id AND o.campaign_id = i.campaign_id
LEFT JOIN operators op ON op.operator_id = o.operator_id"""

USABLE_PHONES = f"""SELECT contact_id, person_id, area_code, number, is_inactive, is_primary, updated_at
FROM contacts WHERE {USABLE}"""

PHONE_CLASS = f"""SELECT contact_id, person_id, {CLASS} AS phone_class, concat_ws('', area_code, number) AS phone
FROM contacts WHERE {USABLE} AND {CLASS} IS NOT NULL"""

USABLE_PHONES_STRICT = f"""SELECT contact_id, person_id, {STRICT_CLASS} AS phone_class
FROM contacts WHERE {STRICT} AND {STRICT_CLASS} IS NOT NULL"""

RANK_PHONES = f"WITH {RANKED}\nSELECT contact_id, person_id, phone_class, phone, phone_rank FROM ranked"

MAX_PHONE_COUNT = f"""WITH normal AS (
  SELECT person_id, {CLASS} AS cls FROM contacts WHERE {USABLE}),
strict AS (
  SELECT person_id, {STRICT_CLASS} AS cls FROM contacts WHERE {STRICT}),
classes AS (SELECT 'primary' AS cls UNION ALL SELECT 'secondary')
SELECT c.cls AS phone_class,
  CAST(coalesce((SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM normal x WHERE x.cls = c.cls
                                     GROUP BY person_id) a), 0) AS INTEGER) AS width,
  CAST(coalesce((SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM strict x WHERE x.cls = c.cls
                                     GROUP BY person_id) b), 0) AS INTEGER) AS strict_width
FROM classes c"""

MERGE_BY_IDENTITY = f"""WITH {_positions()},
{RANKED}
SELECT p.campaign_name, p.creditor_name, p.document, p.name, r.phone_class, r.phone_rank,
       MAX(r.phone) AS phone
FROM positions p JOIN ranked r ON r.person_id = p.debtor_id
GROUP BY p.campaign_name, p.creditor_name, p.document, p.name, r.phone_class, r.phone_rank"""

ATTACH_PHONES = f"""WITH {_positions()},
{RANKED}
SELECT p.*, r.phone_class, r.phone_rank, r.phone
FROM positions p LEFT JOIN ranked r ON r.person_id = p.debtor_id"""

CLEAN_PHONES = f"""SELECT contact_id, person_id, concat_ws('', area_code, number) AS phone,
       {_clean("concat_ws('', area_code, number)")} AS clean_phone
FROM contacts"""

DEBTOR_PHONE_LIST = f"""WITH {_positions()},
{RANKED},
{_lists("positions", IDENTITY)},
identities AS (SELECT DISTINCT campaign_name, creditor_name, document, name FROM positions)
SELECT i.campaign_name, i.creditor_name, i.document, i.name,
       coalesce(l.phones[1:20], []) AS phones, CAST(coalesce(len(l.phones), 0) AS INTEGER) AS valid_phones
FROM identities i LEFT JOIN lists l ON {_null_safe("i", "l", IDENTITY)}"""

VALID_ROWS = f"""valid AS (
  SELECT contact_id, person_id, {_clean("concat_ws('', area_code, number)")} AS clean_phone
  FROM contacts WHERE {USABLE} AND {CLASS} IS NOT NULL)"""

PHONE_QUALITY_REPORT = f"""SELECT person_id, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE {USABLE}) AS usable,
  COUNT(*) FILTER (WHERE {USABLE} AND {CLASS} IS NOT NULL
                   AND {_clean("concat_ws('', area_code, number)")} <> '') AS valid,
  COUNT(DISTINCT CASE WHEN {USABLE} AND {CLASS} IS NOT NULL
                      AND {_clean("concat_ws('', area_code, number)")} <> ''
                 THEN {_clean("concat_ws('', area_code, number)")} END) AS distinct_valid
FROM contacts GROUP BY person_id"""

SHARED_PHONE_NUMBERS = f"""WITH {VALID_ROWS}
SELECT clean_phone, COUNT(DISTINCT person_id) AS persons,
       list(DISTINCT person_id ORDER BY person_id) AS person_ids, COUNT(*) AS rows
FROM valid WHERE clean_phone <> ''
GROUP BY clean_phone HAVING COUNT(DISTINCT person_id) >= 2"""

DUPLICATE_CONTACTS = f"""WITH {VALID_ROWS}
SELECT person_id, clean_phone, COUNT(*) AS rows, MIN(contact_id) AS keep_id,
       list(contact_id ORDER BY contact_id) AS contact_ids
FROM valid WHERE clean_phone <> ''
GROUP BY person_id, clean_phone HAVING COUNT(*) >= 2"""

STRICT_WIDTH_CUTOFF = f"""WITH lengths AS (
  SELECT person_id, {CLASS} AS phone_class, COUNT(*) AS phones
  FROM contacts WHERE {USABLE} AND {CLASS} IS NOT NULL GROUP BY person_id, {CLASS}),
widths AS (
  SELECT cls, MAX(n) AS w FROM (
    SELECT person_id, {STRICT_CLASS} AS cls, COUNT(*) AS n FROM contacts
    WHERE {STRICT} AND {STRICT_CLASS} IS NOT NULL GROUP BY person_id, {STRICT_CLASS}) s
  GROUP BY cls),
classes AS (
  SELECT c.cls, coalesce(w.w, 0) AS w
  FROM (SELECT 'primary' AS cls UNION ALL SELECT 'secondary') c LEFT JOIN widths w ON w.cls = c.cls)
SELECT l.person_id, l.phone_class, l.phones, l.phones - c.w AS cut
FROM lengths l JOIN classes c ON c.cls = l.phone_class
WHERE l.phones > c.w"""

DOCUMENT_KEYS = f"""SELECT person_id, document, {_digits("document")} AS digits_key,
       replace(replace(replace(document, '.', ''), '-', ''), '/', '') AS strip_key
FROM persons"""

RECENT_OUTCOMES = f"""SELECT event_id, document, outcome_id, occurred_at, recorded_at, operator_id, phone
FROM outcomes
WHERE outcome_id IN (56, 57, 58, 59) AND occurred_at >= TIMESTAMP '{AS_OF}' - INTERVAL 7 DAY"""

SUPPRESSION_KEYS = f"WITH {_keys()}\nSELECT document_key FROM skeys"

SUPPRESS_RECENT = f"WITH {_positions()},\n{_keys()},\n{_kept()}\nSELECT * FROM kept"

SUPPRESS_RECENT_SYMMETRIC = f"WITH {_positions()},\n{_keys(symmetric=True)},\n{_kept()}\nSELECT * FROM kept"

SUPPRESSION_REPORT = f"""WITH {_positions()},
{_keys()},
marked AS (
  SELECT p.*, EXISTS (SELECT 1 FROM skeys k
                      WHERE k.document_key IS NOT DISTINCT FROM {_digits("p.document")}) AS s
  FROM positions p)
SELECT campaign_name, COUNT(*) AS positions, COUNT(*) FILTER (WHERE s) AS suppressed,
       COUNT(DISTINCT CASE WHEN s THEN debtor_id END) AS suppressed_debtors,
       COUNT(*) - COUNT(*) FILTER (WHERE s) AS kept
FROM marked GROUP BY campaign_name"""

CAMPAIGN_MAILING = f"WITH {_mailing()}\nSELECT * FROM mailing"

NEGOTIATOR_MAILING = f"WITH {_mailing(negotiator=True)}\nSELECT * FROM mailing"

CAMPAIGN_FUNNEL = f"""WITH {_mailing()},
marked AS (
  SELECT p.campaign_name, EXISTS (SELECT 1 FROM skeys k
                      WHERE k.document_key IS NOT DISTINCT FROM {_digits("p.document")}) AS s
  FROM positions p),
counts AS (
  SELECT campaign_name, COUNT(*) AS positions, COUNT(*) FILTER (WHERE s) AS suppressed
  FROM marked GROUP BY campaign_name),
listed AS (
  SELECT campanha, COUNT(*) AS listed, COUNT(*) FILTER (WHERE telefone_1 = '') AS no_phone,
         SUM({" + ".join(f"CASE WHEN telefone_{i} <> '' THEN 1 ELSE 0 END" for i in range(1, 21))}) AS phones
  FROM mailing GROUP BY campanha)
SELECT c.campaign_name, c.positions, c.suppressed, coalesce(l.listed, 0) AS listed,
       coalesce(l.no_phone, 0) AS no_phone, CAST(coalesce(l.phones, 0) AS BIGINT) AS phones
FROM counts c LEFT JOIN listed l ON l.campanha = c.campaign_name"""

UNCALLED_REASONS = f"""WITH {_mailing()},
claims AS (SELECT * FROM installments WHERE {OVERDUE}),
called AS (
  SELECT k.debtor_id, COUNT(DISTINCT k.campaign_name) AS campaigns,
         BOOL_OR(coalesce(len(l.phones), 0) > 0) AS has_phone
  FROM kept k LEFT JOIN lists l ON {_null_safe("k", "l", IDENTITY)}
  WHERE k.campaign_name IS NOT NULL GROUP BY k.debtor_id)
SELECT d.debtor_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM persons p WHERE p.person_id = d.debtor_id) THEN 'unknown_person'
       WHEN NOT EXISTS (SELECT 1 FROM claims c WHERE c.debtor_id = d.debtor_id) THEN 'nothing_due'
       WHEN NOT EXISTS (SELECT 1 FROM claims c WHERE c.debtor_id = d.debtor_id
                        AND c.campaign_id IS NOT NULL AND c.campaign_id NOT IN ({EXCLUDED})) THEN 'excluded_campaign'
       WHEN EXISTS (SELECT 1 FROM installments a
                    WHERE a.debtor_id = d.debtor_id AND a.origin = 'A' AND a.status = 0) THEN 'open_agreement'
       WHEN NOT EXISTS (SELECT 1 FROM kept k WHERE k.debtor_id = d.debtor_id) THEN 'recent_contact'
       WHEN c.debtor_id IS NULL THEN 'no_campaign_name'
       WHEN NOT c.has_phone THEN 'no_phone'
       ELSE 'listed' END AS reason,
  (SELECT COUNT(DISTINCT installment_id) FROM claims x WHERE x.debtor_id = d.debtor_id) AS claims,
  coalesce(c.campaigns, 0) AS campaigns
FROM (SELECT DISTINCT debtor_id FROM installments) d LEFT JOIN called c ON c.debtor_id = d.debtor_id"""

CALL_COVERAGE = f"""WITH {_mailing()},
listed AS (
  SELECT DISTINCT campanha, NULLIF({_digits("cod")}, '') AS k FROM mailing),
tries AS (
  SELECT DISTINCT event_id, {_digits("document")} AS k, occurred_at FROM outcomes
  WHERE occurred_at <= TIMESTAMP '{AS_OF}'),
joined AS (
  SELECT l.campanha, l.k, t.event_id, t.occurred_at FROM listed l LEFT JOIN tries t ON t.k = l.k)
SELECT campanha, COUNT(DISTINCT k) AS debtors,
  COUNT(DISTINCT k) FILTER (WHERE occurred_at >= TIMESTAMP '{AS_OF}' - INTERVAL 7 DAY) AS attempted_7d,
  COUNT(DISTINCT k) FILTER (WHERE occurred_at >= TIMESTAMP '{AS_OF}' - INTERVAL 30 DAY) AS attempted_30d,
  COUNT(DISTINCT k) FILTER (WHERE event_id IS NULL) AS never_attempted,
  COUNT(*) FILTER (WHERE occurred_at >= TIMESTAMP '{AS_OF}' - INTERVAL 30 DAY) AS attempts_30d
FROM joined GROUP BY campanha"""

REPEAT_DIALS = f"""WITH {_mailing()},
numbered AS (SELECT ROW_NUMBER() OVER () AS n, * FROM mailing),
dialed AS (
  SELECT DISTINCT n, campanha, cod, phone FROM (
    SELECT n, campanha, cod, unnest([{", ".join(f"telefone_{i}" for i in range(1, 21))}]) AS phone FROM numbered) u
  WHERE phone <> '')
SELECT phone, COUNT(*) AS list_rows, COUNT(DISTINCT campanha) AS campaigns, COUNT(DISTINCT cod) AS documents
FROM dialed GROUP BY phone HAVING COUNT(*) >= 2"""

_YESTERDAY = "2025-01-30 12:00:00"

MAILING_DAY_OVER_DAY = f"""WITH today AS (
  WITH {_mailing()} SELECT DISTINCT campanha, cod, nome_razao_social FROM mailing),
yesterday AS (
  WITH {_mailing(_YESTERDAY)} SELECT DISTINCT campanha, cod, nome_razao_social FROM mailing)
SELECT *, 'added' AS change FROM (SELECT * FROM today EXCEPT SELECT * FROM yesterday) a
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM yesterday EXCEPT SELECT * FROM today) r"""

_PEOPLE = """SELECT DISTINCT rtrim(campanha, ' ') AS campanha, rtrim(cod, ' ') AS cod,
       rtrim(nome_razao_social, ' ') AS nome_razao_social FROM mailing"""
_TRIMMED_ORIGINS = """installments AS (
  SELECT * REPLACE (rtrim(origin, ' ') AS origin) FROM memory.main.installments)"""

SOURCE_COMPARISON_CHANGES = f"""WITH exact AS (WITH {_mailing()} {_PEOPLE}),
source AS (WITH {_TRIMMED_ORIGINS}, {_mailing()} {_PEOPLE})
SELECT *, 'added' AS change FROM (SELECT * FROM source EXCEPT SELECT * FROM exact) a
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM exact EXCEPT SELECT * FROM source) r"""

CREDITOR_PORTFOLIO = f"""SELECT i.creditor_id, p.name AS creditor_name,
  COUNT(DISTINCT installment_id) AS installments,
  COUNT(DISTINCT installment_id) FILTER (WHERE status = 0) AS open,
  COUNT(DISTINCT installment_id) FILTER (WHERE {OVERDUE}) AS overdue,
  COUNT(DISTINCT debtor_id) AS debtors,
  COUNT(DISTINCT debtor_id) FILTER (WHERE origin = 'A' AND status = 0) AS agreement_debtors
FROM installments i LEFT JOIN persons p ON p.person_id = i.creditor_id
GROUP BY i.creditor_id, p.name"""

DEBTOR_SUMMARY = f"""WITH debts AS (
  SELECT debtor_id,
    COUNT(DISTINCT installment_id) FILTER (WHERE status = 0) AS open,
    COUNT(DISTINCT installment_id) FILTER (WHERE {OVERDUE}) AS overdue,
    MIN(due_at) FILTER (WHERE {OVERDUE}) AS oldest_overdue,
    bool_or(origin = 'A' AND status = 0) AS open_agreement
  FROM installments GROUP BY debtor_id),
phones AS (
  SELECT person_id, COUNT(*) AS usable_phones FROM contacts WHERE {USABLE} GROUP BY person_id),
contact AS (
  SELECT {_digits("document")} AS k, MAX(occurred_at) AS last_contact
  FROM outcomes WHERE document IS NOT NULL GROUP BY 1)
SELECT d.debtor_id, p.document, p.name, d.open, d.overdue, d.oldest_overdue,
       coalesce(d.open_agreement, false) AS open_agreement,
       coalesce(ph.usable_phones, 0) AS usable_phones, c.last_contact
FROM debts d
LEFT JOIN persons p ON p.person_id = d.debtor_id
LEFT JOIN phones ph ON ph.person_id = d.debtor_id
LEFT JOIN contact c ON c.k = {_digits("p.document")}"""

# --- outcome log ---------------------------------------------------------------------

EVENTS = "events AS (SELECT DISTINCT * FROM outcomes)"
KEYED = f"""keyed AS (
  SELECT *, {_digits("document")} AS document_key FROM events
  WHERE document IS NOT NULL AND {_digits("document")} <> '')"""
BLOCKING = "outcome_id IN (56, 57, 58, 59)"

LATE_OUTCOMES = f"""WITH {EVENTS}
SELECT event_id, document, outcome_id, occurred_at, recorded_at,
       CAST(floor(epoch_us(recorded_at - occurred_at) / 60000000) AS BIGINT) AS delay_minutes,
       {BLOCKING} AS blocking
FROM events WHERE recorded_at - occurred_at > INTERVAL 24 HOUR"""

BLOCKED_CALL_AUDIT = f"""WITH {EVENTS}, {KEYED}
SELECT c.event_id, c.document_key, c.occurred_at, c.outcome_id, COUNT(*) AS blocking_events,
       MAX(b.occurred_at) AS last_blocking_at,
       BOOL_OR(b.recorded_at <= c.occurred_at
               AND replace(replace(replace(b.document, '.', ''), '-', ''), '/', '') = c.document_key) AS preventable
FROM keyed c JOIN keyed b ON b.document_key = c.document_key AND b.{BLOCKING}
  AND b.occurred_at < c.occurred_at AND b.occurred_at >= c.occurred_at - INTERVAL 7 DAY
GROUP BY c.event_id, c.document_key, c.occurred_at, c.outcome_id"""

ATTEMPT_TRAINING_ROWS = f"""WITH due AS (
  SELECT DISTINCT installment_id, debtor_id, due_at FROM installments WHERE origin IN ('C', 'I')),
earlier AS (
  SELECT a.attempt_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE b.{BLOCKING}) AS blocked,
         arg_max(struct_pack(t := b.attempted_at, o := b.{BLOCKING}), (b.attempted_at, b.attempt_id)) AS last
  FROM call_history a JOIN call_history b ON b.debtor_id = a.debtor_id AND b.attempted_at < a.attempted_at
  GROUP BY a.attempt_id)
SELECT a.attempt_id, a.debtor_id, a.attempted_at, a.channel, a.{BLOCKING} AS blocked,
       coalesce(e.n, 0) AS prior_attempts, coalesce(e.blocked, 0) AS prior_blocked,
       e.last.t AS last_attempt_at, e.last.o AS last_blocked,
       (SELECT COUNT(*) FROM due d WHERE d.debtor_id = a.debtor_id AND d.due_at < a.attempted_at) AS due_installments
FROM call_history a LEFT JOIN earlier e ON e.attempt_id = a.attempt_id"""

DAILY_OUTCOME_COUNTS = f"""WITH {EVENTS}
SELECT CAST(occurred_at AS DATE) AS day, outcome_id, COUNT(*) AS events,
       COUNT(DISTINCT CASE WHEN {_digits("document")} <> '' THEN {_digits("document")} END) AS debtors
FROM events GROUP BY 1, 2"""

ATTEMPTS_PER_DEBTOR = f"""WITH {EVENTS}, {KEYED}
SELECT document_key, COUNT(*) AS attempts, COUNT(DISTINCT phone) AS phones,
       COUNT(*) FILTER (WHERE {BLOCKING}) AS blocking, MAX(occurred_at) AS last_at
FROM keyed
WHERE occurred_at >= TIMESTAMP '{AS_OF}' - INTERVAL 30 DAY AND occurred_at < TIMESTAMP '{AS_OF}'
GROUP BY document_key"""

LAST_OUTCOME_PER_DEBTOR = f"""WITH {EVENTS}, {KEYED},
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY document_key ORDER BY occurred_at DESC, event_id DESC) AS rn
  FROM keyed)
SELECT document_key, event_id, outcome_id, occurred_at, operator_id FROM ranked WHERE rn = 1"""

TOP_CALLED_DOCUMENTS = f"""WITH {EVENTS}, {KEYED},
counts AS (SELECT document_key, COUNT(*) AS events FROM keyed GROUP BY document_key),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY events DESC, document_key) AS rank FROM counts)
SELECT CAST(rank AS INTEGER) AS rank, document_key, events,
       CAST(events AS DOUBLE) / (SELECT COUNT(*) FROM events) AS share
FROM ranked WHERE rank <= 100"""

DIALED_PHONE_STATS = f"""WITH {EVENTS},
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY phone ORDER BY occurred_at DESC, event_id DESC) AS rn
  FROM events WHERE phone IS NOT NULL)
SELECT phone, COUNT(*) AS attempts,
       COUNT(DISTINCT CASE WHEN {_digits("document")} <> '' THEN {_digits("document")} END) AS debtors,
       MAX(CASE WHEN rn = 1 THEN outcome_id END) AS last_outcome,
       MAX(CASE WHEN rn = 1 THEN occurred_at END) AS last_at
FROM ranked GROUP BY phone"""

OPERATOR_OUTCOME_RATES = f"""WITH {EVENTS}
SELECT e.operator_id, o.name AS operator_name, COUNT(*) AS attempts,
       COUNT(DISTINCT CASE WHEN {_digits("e.document")} <> '' THEN {_digits("e.document")} END) AS debtors,
       CAST(COUNT(*) FILTER (WHERE {BLOCKING}) AS DOUBLE) / COUNT(*) AS blocking_share
FROM events e LEFT JOIN operators o ON o.operator_id = e.operator_id
GROUP BY e.operator_id, o.name"""

UNMATCHED_OUTCOME_DOCUMENTS = f"""WITH {EVENTS}, {KEYED}
SELECT document_key, COUNT(*) AS events, MAX(occurred_at) AS last_occurred,
       COUNT(DISTINCT document) AS spellings
FROM keyed k
WHERE NOT EXISTS (SELECT 1 FROM persons p WHERE {_digits("p.document")} = k.document_key)
GROUP BY document_key"""

# --- persons and data quality --------------------------------------------------------

IDENTITY_COLLISIONS = """SELECT document, name, COUNT(*) AS persons, list(person_id ORDER BY person_id) AS person_ids
FROM persons WHERE document IS NOT NULL
GROUP BY document, name HAVING COUNT(*) >= 2"""

DOCUMENT_CONFLICTS = f"""SELECT {_digits("document")} AS document_key, COUNT(*) AS persons,
       COUNT(DISTINCT name) AS names, list(person_id ORDER BY person_id) AS person_ids
FROM persons WHERE document IS NOT NULL AND {_digits("document")} <> ''
GROUP BY 1 HAVING COUNT(*) >= 2"""

VALIDATE_INSTALLMENTS = """WITH per_id AS (
  SELECT installment_id, COUNT(*) AS copies, any_value(origin) AS origin,
         any_value(campaign_id) AS campaign_id, any_value(debtor_id) AS debtor_id
  FROM installments GROUP BY installment_id),
coded AS (
  SELECT installment_id, list_sort(list_filter([
    CASE WHEN copies > 1 THEN 'repeated' END,
    CASE WHEN origin IS NULL THEN 'origin_null' END,
    CASE WHEN origin NOT IN ('C', 'I', 'A') AND upper(trim(origin)) IN ('C', 'I', 'A') THEN 'origin_variant' END,
    CASE WHEN campaign_id IS NULL THEN 'campaign_null' END,
    CASE WHEN campaign_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = per_id.campaign_id)
         THEN 'campaign_unknown' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM persons p WHERE p.person_id = per_id.debtor_id)
         THEN 'debtor_unknown' END], lambda x: x IS NOT NULL)) AS problems
  FROM per_id)
SELECT installment_id, problems FROM coded WHERE len(problems) > 0"""

# --- dialer replies ------------------------------------------------------------------


def _jt(doc: str, path: str | None = None) -> str:
    return f"json_type({doc}, '{path}')" if path else f"json_type({doc})"


def _json_id(doc: str, path: str) -> str:
    t = _jt(doc, path)
    text = f"json_extract_string({doc}, '{path}')"
    return (
        f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract({doc}, '{path}')::VARCHAR AS BIGINT) "
        f"WHEN {t} = 'VARCHAR' AND regexp_full_match({text}, '[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"
    )


def _falsy(doc: str, path: str) -> str:
    t = _jt(doc, path)
    return (
        f"({t} = 'NULL' OR ({t} = 'BOOLEAN' AND json_extract({doc}, '{path}')::VARCHAR = 'false') "
        f"OR ({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract({doc}, '{path}')::VARCHAR AS DOUBLE) = 0) "
        f"OR ({t} = 'VARCHAR' AND json_extract_string({doc}, '{path}') = ''))"
    )


IS_OBJECT = "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)"

CAMPAIGN_CATALOG = f"""WITH ok AS (
  SELECT reply_id, body FROM dialer_replies
  WHERE kind = 'list_campaigns' AND status IN (200, 201) AND {IS_OBJECT}),
src AS (
  SELECT reply_id,
    CASE WHEN json_type(body, '$.data') = 'ARRAY' AND json_array_length(body, '$.data') > 0
           THEN json_extract(body, '$.data[*]')
         WHEN json_type(body, '$.campaigns') = 'ARRAY' THEN json_extract(body, '$.campaigns[*]') END AS recs
  FROM ok),
items AS (
  SELECT reply_id, unnest(recs) AS rec, generate_subscripts(recs, 1) - 1 AS pos
  FROM src WHERE recs IS NOT NULL AND len(recs) > 0)
SELECT reply_id, CAST(pos AS INTEGER) AS pos,
  CASE WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(rec, '$.id')::VARCHAR AS BIGINT) END AS campaign_id,
  json_extract(rec, '$.id')::VARCHAR AS raw_id,
  coalesce(json_extract_string(rec, '$.name'), '') AS name,
  CASE WHEN json_type(rec, '$.active') IS NULL THEN true ELSE NOT {_falsy("rec", "$.active")} END AS active
FROM items"""

FILTER_CAMPAIGNS = f"""WITH catalog AS ({CAMPAIGN_CATALOG})
SELECT * FROM catalog WHERE contains(lower(name), 'varejo') AND active"""

EXTRACT_LIST_ID = f"""WITH r AS (
  SELECT reply_id, campaign_id, status, body, status IN (200, 201) AS ok, {IS_OBJECT} AS obj
  FROM dialer_replies WHERE kind = 'create_list'),
c AS (
  SELECT *, CASE WHEN ok AND obj THEN coalesce(
      {_json_id("body", "$.data.mailing_id")}, {_json_id("body", "$.data.id")},
      {_json_id("body", "$.mailing_id")}, {_json_id("body", "$.id")}) END AS list_id
  FROM r)
SELECT reply_id, campaign_id, status, list_id,
  CASE WHEN NOT ok THEN 'http' WHEN NOT obj THEN 'bad_body' WHEN list_id IS NULL THEN 'no_id' END AS error
FROM c"""

OUTCOME_CASE = f"""CASE
    WHEN status IN (200, 201) THEN
      CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_body'
           WHEN kind = 'set_weight' AND {IS_OBJECT} AND json_type(body, '$.success') IS NOT NULL
                AND {_falsy("body", "$.success")} THEN 'weight_failed'
           ELSE 'ok' END
    WHEN status IN (400, 422) THEN 'invalid'
    WHEN status IN (401, 403) THEN 'unauthorized'
    WHEN status = 404 THEN 'not_found'
    WHEN status = 409 THEN 'duplicate'
    WHEN status = 429 THEN 'rate_limited'
    WHEN status >= 500 THEN 'unavailable'
    ELSE 'unexpected' END"""

CLASSIFY_RECEIPTS = f"SELECT reply_id, kind, status, {OUTCOME_CASE} AS outcome FROM dialer_replies"

RECEIPTS_SUMMARY = f"""SELECT kind, {OUTCOME_CASE} AS outcome, COUNT(*) AS replies,
       COUNT(DISTINCT request_key) AS requests, MIN(received_at) AS first_at, MAX(received_at) AS last_at
FROM dialer_replies GROUP BY 1, 2"""

RECEIPT_ROWS = f"""ok AS (
  SELECT reply_id, mailing_id, body FROM dialer_replies
  WHERE kind = 'upload_contacts' AND status IN (200, 201) AND {IS_OBJECT}),
listed AS (
  SELECT reply_id, mailing_id, unnest(json_extract(body, '$.success[*]')) AS e, 'success' AS result
  FROM ok WHERE json_type(body, '$.success') = 'ARRAY'
  UNION ALL
  SELECT reply_id, mailing_id, unnest(json_extract(body, '$.failed[*]')) AS e, 'failed' AS result
  FROM ok WHERE json_type(body, '$.failed') = 'ARRAY'),
receipts AS (
  SELECT l.reply_id, l.mailing_id, json_extract_string(l.e, '$.external_id') AS external_id, l.result,
         json_extract_string(l.e, '$.reason') AS reason
  FROM listed l)"""

RECEIPT_CONTACTS = f"""WITH {RECEIPT_ROWS}
SELECT r.*, EXISTS (SELECT 1 FROM upload_contacts u WHERE u.external_id = r.external_id) AS matched
FROM receipts r"""

FAILED_CONTACTS_RETRY = f"""WITH {RECEIPT_ROWS},
dated AS (
  SELECT r.*, d.received_at FROM receipts r JOIN dialer_replies d ON d.reply_id = r.reply_id
  WHERE r.external_id IS NOT NULL),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY external_id
                               ORDER BY received_at DESC, reply_id DESC, result = 'failed' DESC) AS rn,
         COUNT(*) OVER (PARTITION BY external_id) AS attempts
  FROM dated)
SELECT external_id, reply_id AS last_reply_id, reason, attempts,
       (SELECT COUNT(*) FROM upload_contacts u WHERE u.external_id = ranked.external_id) AS contacts
FROM ranked WHERE rn = 1 AND result = 'failed'"""

RETRIED_REQUESTS = """SELECT request_key, COUNT(*) AS replies,
       string_agg(CAST(status AS VARCHAR), ',' ORDER BY received_at, reply_id) AS statuses,
       arg_max(status, (received_at, reply_id)) AS final_status, COUNT(DISTINCT kind) AS kinds
FROM dialer_replies GROUP BY request_key HAVING COUNT(*) >= 2"""

# --- upload contacts -----------------------------------------------------------------

VALIDATE_CONTACTS = """SELECT mailing_id, external_id, name, document, email,
       list_filter(phones, lambda p: p IS NOT NULL) AS phones, extra
FROM upload_contacts WHERE len(phones) <= 20"""

STRICT_UPLOAD_LISTS = """SELECT mailing_id, COUNT(*) AS contacts, SUM(big) AS too_many, SUM(big) = 0 AS accepted,
       CASE WHEN SUM(big) = 0 THEN COUNT(*) ELSE 0 END AS sent
FROM (SELECT mailing_id, CASE WHEN len(phones) > 20 THEN 1 ELSE 0 END AS big FROM upload_contacts) c
GROUP BY mailing_id"""

REJECTED_CONTACTS = """SELECT mailing_id, external_id, name, document, CAST(len(phones) AS INTEGER) AS phone_count,
       'too_many_phones' AS reason
FROM upload_contacts WHERE len(phones) > 20"""

# --- streams -------------------------------------------------------------------------

STREAM_OUTCOME_INGEST = "SELECT DISTINCT event_id, document, outcome_id, occurred_at, recorded_at, operator_id, phone FROM outcomes"

STREAM_SUPPRESSION_KEYS = SUPPRESSION_KEYS

STREAM_HOURLY_OUTCOMES = """WITH events AS (SELECT DISTINCT * FROM outcomes)
SELECT date_trunc('hour', occurred_at) AS window_start, outcome_id, COUNT(*) AS events
FROM events
WHERE recorded_at <= date_trunc('hour', occurred_at) + INTERVAL 3 HOUR
GROUP BY 1, 2"""

# --- mailing files -------------------------------------------------------------------

HEADER = "\ufeff" + ";".join(
    ["COD", "CPFCNPJ CLIENTE", "NOME / RAZAO SOCIAL", "CAMPANHA"] + [f"TELEFONE_{i}" for i in range(1, 21)]
)


def _manifest(job: str) -> str:
    negotiator = job == "negociadores"
    neg = "negociador" if negotiator else "CAST(NULL AS VARCHAR)"
    middle = "negociador || ' - ' || " if negotiator else ""
    keys = "negociador, campanha" if negotiator else "campanha"
    order = "negotiator, campaign" if negotiator else "campaign"
    return f"""(WITH {_mailing(negotiator=negotiator)},
groups AS (
  SELECT '{job}' AS job, campanha AS campaign, {neg} AS negotiator,
         translate('Mailing ' || campanha || ' - ' || {middle}'2025-01-31.csv', '/\\:', '---') AS base_name,
         COUNT(*) AS rows
  FROM mailing GROUP BY {keys}),
numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY base_name ORDER BY {order}) AS n FROM groups)
SELECT job, campaign, negotiator, base_name,
       CASE WHEN n = 1 THEN base_name
            ELSE regexp_replace(base_name, '\\.csv$', '') || ' (' || CAST(n AS VARCHAR) || ').csv' END AS file_name,
       rows
FROM numbered)"""


MAILING_MANIFEST = f"""SELECT * FROM {_manifest("campanhas")} c
UNION ALL
SELECT * FROM {_manifest("negociadores")} n"""

RERUN_MAILING_FILES = f"""WITH early AS (
  WITH outcomes AS (SELECT * FROM memory.main.outcomes WHERE recorded_at < TIMESTAMP '2025-01-31 00:00:00')
  {MAILING_MANIFEST}),
late AS ({MAILING_MANIFEST}),
fates AS (
  SELECT job, campaign, negotiator, MAX(before) AS before, MAX(after) AS after FROM (
    SELECT job, campaign, negotiator, rows AS before, NULL AS after FROM early
    UNION ALL
    SELECT job, campaign, negotiator, NULL, rows FROM late) u
  GROUP BY job, campaign, negotiator)
SELECT job, campaign, negotiator,
       CASE WHEN before IS NULL THEN 'new' WHEN after IS NULL THEN 'withdrawn' ELSE 'replaced' END AS state,
       coalesce(before, 0) AS rows_before, coalesce(after, 0) AS rows_after
FROM fates"""

WRITE_BY_CAMPAIGN = f"""SELECT campaign, file_name, rows AS data_rows, '{HEADER}' AS header
FROM {_manifest("campanhas")} m"""

WRITE_BY_NEGOTIATOR = f"""SELECT negotiator, campaign, file_name, rows AS data_rows, '{HEADER}' AS header
FROM {_manifest("negociadores")} m"""

READ_MAILING_CSV = f"""WITH files AS (SELECT campaign, file_name FROM {_manifest("campanhas")} m),
rows AS (WITH {_mailing()} SELECT * FROM mailing)
SELECT f.file_name, NULLIF(r.cod, '') AS external_id, NULLIF(r.cpfcnpj_cliente, '') AS document,
       NULLIF(r.nome_razao_social, '') AS name, NULLIF(r.campanha, '') AS campaign,
       list_filter([{", ".join(f"r.telefone_{i}" for i in range(1, 21))}], lambda p: p <> '') AS phones
FROM rows r JOIN files f ON f.campaign = r.campanha"""

# --- lake loads ----------------------------------------------------------------------

SCAN_OUTCOMES = STREAM_OUTCOME_INGEST

SCAN_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}"
    for t in ["persons", "installments", "contacts", "assignments", "campaigns", "operators"]
)

# --- clusters ------------------------------------------------------------------------


def _components(held: str, nodes: str) -> str:
    """Clusters by recursive reachability over star edges (holder to smallest holder)."""
    return f"""centre AS (SELECT k, MIN(person_id) AS c FROM held GROUP BY k),
edges AS (
  SELECT h.person_id AS a, c.c AS b FROM held h JOIN centre c ON c.k = h.k WHERE h.person_id <> c.c
  UNION
  SELECT c.c AS a, h.person_id AS b FROM held h JOIN centre c ON c.k = h.k WHERE h.person_id <> c.c),
nodes AS ({nodes}),
reach(node, label) AS (
  SELECT person_id, person_id FROM nodes
  UNION
  SELECT e.b, r.label FROM reach r JOIN edges e ON e.a = r.node),
labels AS (SELECT node, MIN(label) AS cluster_id FROM reach GROUP BY node)
SELECT node AS person_id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS size FROM labels"""


PHONE_CLUSTERS = f"""WITH RECURSIVE {VALID_ROWS},
held AS (SELECT DISTINCT person_id, clean_phone AS k FROM valid WHERE clean_phone <> ''),
{_components("held", "SELECT DISTINCT person_id FROM held")}"""

PERSON_IDENTITY_CLUSTERS = f"""WITH RECURSIVE {VALID_ROWS},
held AS (
  SELECT DISTINCT v.person_id, 'p' || v.clean_phone AS k FROM valid v
  WHERE v.clean_phone <> '' AND EXISTS (SELECT 1 FROM persons p WHERE p.person_id = v.person_id)
  UNION
  SELECT person_id, 'd' || {_digits("document")} AS k FROM persons
  WHERE document IS NOT NULL AND {_digits("document")} <> ''),
{_components("held", "SELECT person_id FROM persons")}"""

# --- list requests -------------------------------------------------------------------

LIST_REQUESTS = f"""WITH catalog AS ({CAMPAIGN_CATALOG}),
picked AS (SELECT DISTINCT campaign_id FROM catalog WHERE active AND campaign_id IS NOT NULL),
created AS (SELECT campaign_id, list_id FROM ({EXTRACT_LIST_ID}) x WHERE list_id IS NOT NULL),
bodies AS (
  SELECT 'create_list' AS kind, p.campaign_id, CAST(NULL AS BIGINT) AS mailing_id,
         json_object('name', 'Mailing ' || coalesce(c.name, '') || ' - 2025-01-31',
                     'campaign_id', p.campaign_id)::VARCHAR AS body
  FROM picked p JOIN campaigns c ON c.campaign_id = p.campaign_id
  UNION ALL
  SELECT 'set_weight', campaign_id, list_id, json_object('mailing_id', list_id, 'weight', 1)::VARCHAR
  FROM created)
SELECT kind, campaign_id, mailing_id, sha256(body) AS batch_key, body FROM bodies"""
