"""Shared DuckDB views for the `..._SQL` statements that accompany the named queries.

These statements are reference implementations, written for clarity rather than scale.
"""

import re


def _parse_integer_sql(expr: str, integer_type: str) -> str:
    is_integer = f"regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
    return (
        f"CASE WHEN {is_integer} THEN TRY_CAST(trim({expr}, ' ') AS {integer_type}) END"
    )


def parse_order_date_sql(expr: str) -> str:
    """Build SQL that parses `expr` as a dd.MM.yy date."""
    iso_date = f"'20' || {expr}[7:8] || '-' || {expr}[4:5] || '-' || {expr}[1:2]"
    return rf"CASE WHEN {expr} SIMILAR TO '\d\d\.\d\d\.\d\d' THEN TRY_CAST({iso_date} AS DATE) END"


def add_missing_brackets_sql(expr: str) -> str:
    """Build SQL that adds any missing opening or closing square bracket to `expr`."""
    return f"""(CASE WHEN starts_with({expr}, '[') THEN '' ELSE '[' END || {expr}
        || CASE WHEN ends_with({expr}, ']') THEN '' ELSE ']' END)"""


def parse_strict_json_sql(expr: str) -> str:
    """Build SQL that parses `expr` as strict JSON, returning null if it is invalid.

    DuckDB's own parser would accept trailing commas and NaN.
    """
    masked_json = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({masked_json}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CASE WHEN NOT {is_nonstandard} THEN TRY_CAST({expr} AS JSON) END"


def parse_object_array_sql(expr: str) -> str:
    """Build SQL that extracts the elements of a JSON array of objects, or null for other input."""
    elements = f"json_extract({expr}, '$[*]')"
    non_objects = f"list_filter({elements}, lambda it: json_type(it) <> 'OBJECT')"
    return f"CASE WHEN json_type({expr}) = 'ARRAY' AND len({non_objects}) = 0 THEN {elements} END"


def clean_invoices_sql(raw_invoices: str) -> str:
    """Build SQL that cleans the `raw_invoices` relation and adds the exact `net` amount."""
    return f"""
    SELECT *, CAST(CAST(gross_cents AS HUGEINT) * (100 - CAST(vat_pct AS HUGEINT))
                   AS DECIMAL(30, 0)) * 0.0001 AS net
    FROM (SELECT * EXCLUDE (id, orderid, companyid, grossvalue, vat),
                 id AS invoice_id, orderid AS order_id, companyid AS company_id,
                 {_parse_integer_sql("grossvalue", "BIGINT")} AS gross_cents,
                 {_parse_integer_sql("vat", "INTEGER")} AS vat_pct
          FROM {raw_invoices})"""


def payout_lines_sql(orders: str, invoices: str) -> str:
    """Build SQL for the commission (`earned`) per invoice and entry in its order's owner list."""
    return f"""
    SELECT *, {earned("owner_rank")} AS earned
    FROM (SELECT *, coalesce(list_position(pieces, salesowner), 0) AS owner_rank
          FROM (SELECT i.*, string_split(o.salesowners, ', ') AS pieces,
                       trim(unnest(string_split(o.salesowners, ', ')), ' ') AS salesowner
                FROM {invoices} i JOIN {orders} o USING (order_id)))"""


def earned(rank: str) -> str:
    """Build SQL for the commission on `net` for an owner with the given `rank`."""
    return f"""CASE {rank} WHEN 1 THEN net * 0.0600 WHEN 2 THEN net * 0.0250
        WHEN 3 THEN net * 0.0095 ELSE 0 END"""


_VIEWS = {
    "typed_orders": f"""
    SELECT *, strftime(order_date, '%Y-%m') AS year_month, owners[1] AS lead_owner,
           coalesce(crate_type IN ('Plastic', 'Wood', 'Metal'), false) AS known_type
    FROM (SELECT * REPLACE ({parse_order_date_sql("order_date")} AS order_date), order_date AS date_text,
                 list_transform(string_split(salesowners, ','), lambda it: trim(it, ' ')) AS slots,
                 list_filter(slots, lambda it: it <> '') AS owners,
                 nullif(regexp_replace(lower(company_name), '[^\\p{{L}}\\p{{Nd}}]', '', 'g'), '')
                     AS name_key
          FROM crate_orders)""",
    "listings": "SELECT *, unnest(owners) AS salesowner FROM typed_orders",
    "verbatim_listings": """
    SELECT *, unnest(string_split(salesowners, ',')) AS salesowner FROM typed_orders""",
    # An ICU sort key encodes the base letters up to the first 01 byte, then accents and case.
    "usual_names": r"""
    SELECT salesowner, listing_count,
           first(salesowner) OVER (PARTITION BY regexp_extract(sort_key, '^(..)*?01')
                                   ORDER BY listing_count DESC, salesowner) AS usual_name
    FROM (SELECT salesowner, count(*) AS listing_count,
                 icu_sort_key(trim(regexp_replace(salesowner, '[\s\p{Z}]+', ' ', 'g')), 'en')
                     AS sort_key
          FROM listings GROUP BY salesowner)""",
    "plastic_sales": """
    SELECT * FROM listings
    WHERE crate_type = 'Plastic' AND order_id IS NOT NULL AND order_date IS NOT NULL""",
    "contact_orders": f"""
    SELECT *, coalesce((contacts[1] ->> 'contact_name') || ' '
                       || (contacts[1] ->> 'contact_surname'), 'John Doe') AS contact_full_name,
           coalesce(contacts[1] ->> 'city', 'Unknown') || ', '
               || coalesce(contacts[1] ->> 'cp', 'UNK00') AS contact_address
    FROM (SELECT *, {parse_object_array_sql("parsed")} AS contacts
          FROM (SELECT *, {parse_strict_json_sql("contact_json")} AS parsed
                FROM (SELECT *, replace({add_missing_brackets_sql("bare")}, '""', '"') AS contact_json
                      FROM (SELECT *, trim(coalesce(contact_data, '[]'), '"') AS bare
                            FROM typed_orders))))""",
    "typed_invoices": clean_invoices_sql("crate_invoices"),
    "payout_lines": payout_lines_sql("crate_orders", "typed_invoices"),
    "winning_updates": """
    SELECT * FROM order_updates WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id
                               ORDER BY changed_at DESC, update_id DESC) = 1""",
    "corrected_orders": """
    SELECT o.* EXCLUDE (received_at), CAST(NULL AS BIGINT) AS update_id
    FROM crate_orders o ANTI JOIN winning_updates USING (order_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (cancelled, changed_at) FROM winning_updates WHERE NOT cancelled""",
    "parsed_documents": f"""
    SELECT *, {parse_object_array_sql("(parsed -> '$.data.invoices')")} AS entries
    FROM (SELECT *, {parse_strict_json_sql("file_text")} AS parsed FROM invoice_documents)""",
    "document_entries": """
    SELECT file_name, received_at, entry_no, entry ->> 'id' AS id, entry ->> 'orderId' AS orderid,
           entry ->> 'companyId' AS companyid, entry ->> 'grossValue' AS grossvalue,
           entry ->> 'vat' AS vat
    FROM (SELECT file_name, received_at, unnest(entries) AS entry,
                 generate_subscripts(entries, 1) - 1 AS entry_no
          FROM parsed_documents)""",
    "document_invoices": clean_invoices_sql("document_entries"),
    "id_links": """
    SELECT DISTINCT a.company_id AS one, b.company_id AS other
    FROM (SELECT DISTINCT company_id, name_key FROM typed_orders) a
    JOIN (SELECT DISTINCT company_id, name_key FROM typed_orders) b USING (name_key)
    WHERE a.company_id <> b.company_id""",
    "resolved_ids": """
    WITH RECURSIVE reach(company_id, reached) AS (
        SELECT company_id, company_id FROM crate_orders WHERE company_id IS NOT NULL
        UNION
        SELECT company_id, other FROM reach JOIN id_links ON reached = one)
    SELECT company_id, min(reached) AS resolved_id, count(*) AS id_count FROM reach GROUP BY ALL""",
}


def with_views(query: str) -> str:
    """Make `query` self-contained by prepending the views it depends on as CTEs."""
    ctes: list[str] = []
    for name, body in reversed(_VIEWS.items()):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *ctes)):
            ctes.insert(0, f"{name} AS ({body})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM ({query})" if ctes else query
