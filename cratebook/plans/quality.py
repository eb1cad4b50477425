"""Data quality checks on the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from cratebook.jobs import quarantine
from cratebook.operators import documents, quality
from cratebook.plans import inputs
from cratebook.plans.sql_views import clean_invoices_sql, with_views
from cratebook.schemas import INVOICE_FIELDS, ORDER_FIELDS, ORDER_FILE_HEADER
from cratebook.sources.tables import read_table


def order_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw order records that fail each data quality rule."""
    return quality.order_quality_report(inputs.read_raw_orders(spark, data_dir))


ORDER_QUALITY_REPORT_SQL = with_views("""
    SELECT rule_name, failed_rows, total_rows
    FROM (SELECT count(*) AS total_rows,
                 count(*) FILTER (coalesce(order_id, '') = '') AS missing_order_id,
                 count(*) FILTER (order_id <> '' AND copies > 1) AS repeated_order_id,
                 count(*) FILTER (order_date IS NULL) AS bad_date,
                 count(*) FILTER (order_date > CAST(received_at AS DATE)) AS future_date,
                 count(*) FILTER (order_date + 30 < CAST(received_at AS DATE)) AS late_arrival,
                 count(*) FILTER (NOT known_type) AS unknown_crate_type,
                 count(*) FILTER (contacts IS NULL) AS unreadable_contacts,
                 count(*) FILTER (lead_owner IS NULL) AS no_owner
          FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM contact_orders))
    UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE (total_rows))))
""")


def quarantine_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split orders into valid and quarantined rows; return the latter with rejection reasons."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    _, rejected = quarantine.quarantine_orders(
        inputs.read_raw_orders(spark, data_dir), output_path
    )
    return rejected.select(*ORDER_FIELDS, "reasons")


QUARANTINE_ORDERS_SQL = with_views("""
    SELECT order_id, date_text AS order_date, company_id, company_name, crate_type, contact_data,
           salesowners,
           concat_ws(',', CASE WHEN o.order_date IS NULL THEN 'bad_date' END,
                     CASE WHEN coalesce(company_id, '') = '' THEN 'missing_company' END,
                     CASE WHEN coalesce(order_id, '') = '' THEN 'missing_order_id' END,
                     CASE WHEN lead_owner IS NULL THEN 'no_owner' END,
                     CASE WHEN NOT known_type THEN 'unknown_crate_type' END) AS reasons
    FROM typed_orders o WHERE reasons <> ''
""")


def quarantine_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split invoices into payable and quarantined rows; return the latter with their reasons."""
    _, rejected = quarantine.quarantine_invoices(
        inputs.read_raw_invoices(spark, data_dir),
        inputs.orders(spark, data_dir),
        inputs.resolve_output_dir(spark, output_dir),
    )
    return rejected.select(*INVOICE_FIELDS, "reasons")


QUARANTINE_INVOICES_SQL = f"""
    SELECT invoice_id AS id, i.order_id AS orderid, company_id AS companyid,
           gross_text AS grossvalue, vat_text AS vat,
           concat_ws(',', CASE WHEN gross_cents IS NULL THEN 'bad_gross' END,
                     CASE WHEN coalesce(vat_pct, -1) NOT BETWEEN 0 AND 100 THEN 'bad_vat' END,
                     CASE WHEN NOT list_contains(ids, company_id) THEN 'company_mismatch' END,
                     CASE WHEN coalesce(invoice_id, '') = '' THEN 'missing_id' END,
                     CASE WHEN o.order_id IS NULL THEN 'unknown_order' END) AS reasons
    FROM ({clean_invoices_sql("(FROM crate_invoices SELECT *, grossvalue gross_text, vat vat_text)")}) i
    LEFT JOIN (SELECT order_id, list(DISTINCT company_id) FILTER (company_id IS NOT NULL) AS ids
               FROM crate_orders GROUP BY order_id) o ON i.order_id = o.order_id
    WHERE reasons <> ''
"""


def audit_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit order files for invalid headers, wrong field counts and duplicate deliveries."""
    return documents.audit_order_files(read_table(spark, data_dir, "order_exports"))


AUDIT_ORDER_EXPORTS_SQL = rf"""
    SELECT file_name,
           lines[1] IN ('{ORDER_FILE_HEADER}', chr(65279) || '{ORDER_FILE_HEADER}') AS header_ok,
           len(separators) AS record_count,
           len(list_filter(separators, lambda n: n < 6)) AS short_records,
           len(list_filter(separators, lambda n: n > 6)) AS long_records,
           nullif(first(file_name) OVER (PARTITION BY file_text ORDER BY received_at, file_name),
                  file_name) AS copy_of
    FROM (SELECT *, list_transform(
                     list_filter(lines[2:], lambda line: trim(line, ' ') <> ''),
                     lambda line: list_sum(list_transform(
                         string_split(line, '"'),
                         lambda stretch, i: (i % 2) * (len(string_split(stretch, ';')) - 1))))
                 AS separators
          FROM (SELECT *, string_split_regex(file_text, '\r?\n') AS lines FROM order_exports))
"""


def audit_invoice_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each invoice document's status and quarantine malformed ones with their raw text."""
    accepted, rejected = quarantine.quarantine_documents(
        read_table(spark, data_dir, "invoice_documents"),
        inputs.resolve_output_dir(spark, output_dir),
    )
    audit_columns = ["file_name", "status", "invoice_count", "incomplete_count"]
    return accepted.select(*audit_columns).unionByName(rejected.select(*audit_columns))


AUDIT_INVOICE_DOCUMENTS_SQL = with_views("""
    SELECT file_name,
           CASE WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN entries IS NULL THEN 'no_list' WHEN len(entries) = 0 THEN 'empty'
                ELSE 'ok' END AS status,
           coalesce(len(entries), 0) AS invoice_count, coalesce(gaps, 0) AS incomplete_count
    FROM parsed_documents
    LEFT JOIN (SELECT file_name, count(*) AS gaps FROM document_entries
               WHERE id || orderid || companyid || grossvalue || vat IS NULL GROUP BY ALL)
    USING (file_name)
""")
