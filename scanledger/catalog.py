"""Everything that can be run by name."""

from __future__ import annotations

from scanledger.models import order_volume, patients, report_text, topics, turnaround
from scanledger.plans.ingest import corrections, loads, pair_quarantine, validation
from scanledger.plans.journeys import lifecycle, lookups, sequences, utilization
from scanledger.plans.physicians import handoffs, second_reading
from scanledger.plans.quality import (
    attribution,
    audits,
    duplicates,
    reconciliation,
    timeliness,
)
from scanledger.plans.reports import content, extraction, followup
from scanledger.plans.runs import audit_log, failures
from scanledger.plans.summary import (
    daily_totals,
    history,
    restatement,
    retention,
    schedule,
    stages,
)
from scanledger.plans.summary import job as summary
from scanledger.plans.timeline import identity, incremental, research, thresholds
from scanledger.plans.timeline import job as timeline
from scanledger.plans.turnaround import distribution, rates, survival
from scanledger.plans.workload import backlog, reach, volume
from scanledger.storage import tables
from scanledger.streaming import deadlines, reports, studies, visits

# These need nothing but a session and the folder of the raw tables.
QUERIES = (
    timeline.patient_timeline,
    timeline.patient_timeline_normalized,
    timeline.study_history,
    timeline.study_gap,
    timeline.quality_filter,
    timeline.modality_pivot,
    thresholds.quality_threshold_sweep,
    thresholds.quality_retake_rates,
    identity.merged_patient_timeline,
    identity.patient_merge_audit,
    identity.duplicate_patient_clusters,
    research.research_extract,
    summary.turnaround_summary,
    stages.recent_reports,
    stages.recent_report_orders,
    stages.recent_rejected_pairs,
    stages.recent_clean_pairs,
    stages.turnaround_by_ids,
    stages.report_turnaround,
    schedule.summary_archive_replace,
    schedule.summary_run_audit,
    schedule.summary_restart,
    schedule.summary_restatement,
    retention.archive_retention,
    history.summary_backfill,
    history.summary_run_comparison,
    history.late_report_impact,
    restatement.correction_impact,
    validation.source_validation,
    loads.load_studies,
    loads.load_patients,
    loads.load_reports_by_day,
    corrections.orders_upsert,
    corrections.patient_versions,
    corrections.order_demographics,
    pair_quarantine.report_quarantine,
    pair_quarantine.quarantine_replay,
    audits.modality_mapping_audit,
    audits.data_quality_trend,
    audits.report_addenda,
    reconciliation.join_loss_audit,
    reconciliation.order_study_reconciliation,
    attribution.study_order_links,
    attribution.image_quality_by_location,
    duplicates.rekeyed_orders,
    duplicates.summary_overcount,
    timeliness.arrival_delays,
    audit_log.audit_latest_state,
    audit_log.audit_job_reliability,
    audit_log.audit_overlapping_runs,
    failures.audit_failure_causes,
    sequences.modality_transitions,
    sequences.care_episodes,
    sequences.imaging_pathways,
    sequences.patient_event_timeline,
    utilization.ct_rolling_exposure,
    utilization.utilization_by_age_gender,
    utilization.cohort_return_rates,
    lifecycle.order_lifecycle,
    lookups.prior_study_lookup,
    lookups.critical_finding_followup,
    extraction.report_fields,
    extraction.report_fields_salvage,
    extraction.report_xml_health,
    extraction.report_xml_paths,
    content.latest_impressions,
    content.top_exam_titles,
    content.approx_frequent_impressions,
    content.repeat_exams,
    followup.followup_compliance,
    followup.lesion_size_changes,
    distribution.turnaround_percentiles,
    distribution.approx_turnaround_quantiles,
    distribution.turnaround_outliers,
    distribution.physician_ranking,
    rates.turnaround_subtotals,
    rates.turnaround_target_breaches,
    rates.critical_rate_by_location,
    survival.time_to_report_curve,
    backlog.unreported_order_aging,
    backlog.daily_backlog,
    volume.order_hour_profile,
    volume.order_volume_anomalies,
    reach.approx_distinct_patients,
    reach.approx_location_overlap,
    handoffs.physician_handoff_rank,
    handoffs.physician_communities,
    second_reading.peer_review_sample,
    turnaround.adjusted_turnaround_effects,
    turnaround.turnaround_prediction,
    report_text.critical_text_classifier,
    report_text.modality_from_report,
    patients.patient_return_prediction,
    patients.patient_segments,
    order_volume.order_volume_forecast,
    topics.impression_topics,
    studies.stream_patient_timeline,
    studies.stream_study_ingest,
    studies.stream_study_gap,
    reports.stream_turnaround_summary,
    reports.stream_critical_alerts,
    visits.stream_order_visits,
    deadlines.stream_overdue_orders,
    deadlines.stream_run_monitor,
)

# These act on tables that outlive the run, so they must be told where those are.
OPERATIONS = (
    summary.run_summary,
    summary.restart_summary,
    retention.archive_weekly_runs,
    retention.expire_weekly_runs,
    incremental.merge_study_delivery,
    daily_totals.merge_report_delivery,
    loads.reload_report_days,
    report_text.score_new_reports,
    turnaround.predict_new_orders,
    tables.read_stored_table,
)
