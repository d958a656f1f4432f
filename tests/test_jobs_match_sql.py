"""Each job with a closed-form result equals its DuckDB statement.

Runs on the smallest scale and on the small copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tables import assert_same_rows, data_root, duck_for, rows_of, sql_rows
from quadsift.jobs import checks as check_jobs
from quadsift.jobs import entities as entity_jobs
from quadsift.jobs import links as link_jobs
from quadsift.jobs import profile as profile_jobs
from quadsift.jobs import reports as report_jobs
from quadsift.jobs import stages as stage_jobs
from quadsift.plans import entities, links, lists, places, profile, quality, reports, stages

CASES = [
    (stage_jobs.find_place_graphs, stages.PLACE_GRAPHS_SQL),
    (stage_jobs.extract_listed_graphs, stages.LISTED_GRAPH_LINES_SQL),
    (stage_jobs.index_graph_documents, stages.GRAPH_DOCUMENTS_SQL),
    (stage_jobs.refine_country_quads, stages.COUNTRY_QUAD_LINES_SQL),
    (stage_jobs.country_host_report, stages.COUNTRY_HOST_COUNTS_SQL),
    (stage_jobs.place_host_report, stages.PLACE_COUNTRY_HOST_COUNTS_SQL),
    (stage_jobs.place_country_quads, stages.PLACE_COUNTRY_QUAD_LINES_SQL),
    (stage_jobs.place_graph_index, stages.PLACE_GRAPH_DOCUMENTS_SQL),
    (stage_jobs.place_lines, stages.PLACE_LINES_SQL),
    (stage_jobs.keyword_lines, stages.KEYWORD_LINES_SQL),
    (stage_jobs.postal_prefix_lines, stages.POSTAL_PREFIX_LINES_SQL),
    (stage_jobs.country_graphs, stages.COUNTRY_GRAPH_SIZES_SQL),
    (profile_jobs.split_quads, profile.SPLIT_QUADS_SQL),
    (profile_jobs.render_quads, profile.RENDERED_QUAD_LINES_SQL),
    (profile_jobs.distinct_quads, profile.DISTINCT_QUADS_SQL),
    (profile_jobs.triples_per_graph, profile.TRIPLES_PER_GRAPH_SQL),
    (profile_jobs.graph_hosts, profile.GRAPH_HOSTS_SQL),
    (profile_jobs.statements_per_host, profile.STATEMENTS_PER_HOST_SQL),
    (profile_jobs.top_hosts, profile.TOP_HOSTS_SQL),
    (profile_jobs.top_graphs, profile.TOP_GRAPHS_SQL),
    (profile_jobs.graph_size_histogram, profile.GRAPH_SIZE_HISTOGRAM_SQL),
    (profile_jobs.subjects_per_graph, profile.SUBJECTS_PER_GRAPH_SQL),
    (profile_jobs.predicate_usage, profile.PREDICATE_USAGE_SQL),
    (profile_jobs.namespace_usage, profile.NAMESPACE_USAGE_SQL),
    (profile_jobs.type_class_counts, profile.TYPE_CLASS_COUNTS_SQL),
    (profile_jobs.language_tag_counts, profile.LANGUAGE_TAG_COUNTS_SQL),
    (profile_jobs.datatype_counts, profile.DATATYPE_COUNTS_SQL),
    (profile_jobs.country_value_variants, profile.COUNTRY_VALUE_VARIANTS_SQL),
    (profile_jobs.postal_code_prefix_profile, profile.POSTAL_CODE_PREFIX_PROFILE_SQL),
    (profile_jobs.address_records, profile.ADDRESS_RECORDS_SQL),
    (profile_jobs.place_entities, profile.PLACE_ENTITIES_SQL),
    (profile_jobs.graphs_without_host, profile.GRAPHS_WITHOUT_HOST_SQL),
    (profile_jobs.oversized_graphs, profile.OVERSIZED_GRAPHS_SQL),
    (profile_jobs.blank_node_reuse, profile.BLANK_NODE_REUSE_SQL),
    (profile_jobs.graphs_split_across_files, profile.GRAPHS_SPLIT_ACROSS_FILES_SQL),
    (stage_jobs.load_graph_list, lists.LOADED_GRAPH_LIST_SQL),
    (check_jobs.quarantine_malformed_lines, quality.QUARANTINED_LINES_SQL),
    (check_jobs.redelivered_lines, quality.REDELIVERED_LINES_SQL),
    (check_jobs.duplicate_quads, quality.DUPLICATE_QUADS_SQL),
    (check_jobs.exact_duplicate_pages, quality.EXACT_DUPLICATE_PAGES_SQL),
    (check_jobs.dump_file_reconciliation, quality.DUMP_FILE_RECONCILIATION_SQL),
    (check_jobs.late_dump_files, quality.LATE_DUMP_FILES_SQL),
    (check_jobs.place_graphs_by_place, places.PLACE_GRAPHS_BY_PLACE_SQL),
    (check_jobs.place_summary_by_place, places.PLACE_SUMMARY_BY_PLACE_SQL),
    (check_jobs.host_place_share, places.HOST_PLACE_SHARE_SQL),
    (check_jobs.extractor_statement_counts, places.EXTRACTOR_STATEMENT_COUNTS_SQL),
    (check_jobs.label_agreement, places.LABEL_AGREEMENT_SQL),
    (stage_jobs.saved_list_host_reports, lists.SAVED_LIST_HOST_REPORTS_SQL),
    (check_jobs.graph_list_coverage, lists.GRAPH_LIST_COVERAGE_SQL),
    (check_jobs.graph_list_drift, lists.GRAPH_LIST_DRIFT_SQL),
    (link_jobs.cross_host_links, links.CROSS_HOST_LINKS_SQL),
    (link_jobs.host_link_components, links.HOST_LINK_COMPONENTS_SQL),
    (link_jobs.same_as_clusters, links.SAME_AS_CLUSTERS_SQL),
    (entity_jobs.completed_addresses, entities.COMPLETED_ADDRESSES_SQL),
    (entity_jobs.match_graph_pattern, entities.EVENTS_SQL),
    (entity_jobs.entity_records, entities.ENTITY_RECORDS_SQL),
    (entity_jobs.fused_entities, entities.FUSED_ENTITIES_SQL),
    (entity_jobs.merged_ntriples, entities.MERGED_NTRIPLES_SQL),
    (entity_jobs.place_directory, entities.PLACE_DIRECTORY_SQL),
    (report_jobs.place_page_report, reports.PLACE_PAGE_REPORT_SQL),
    (report_jobs.extraction_funnel, reports.EXTRACTION_FUNNEL_SQL),
    (report_jobs.missed_place_pages, reports.MISSED_PLACE_PAGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder = os.path.join(data_root(), scale)
    con = duck_for(folder)
    assert_same_rows(rows_of(job(spark, folder)), sql_rows(con, sql))
