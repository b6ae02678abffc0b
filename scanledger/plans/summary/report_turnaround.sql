SELECT report_id, order_id, location_id, attending_physician_id, modality,
    modality_group AS normalized_modality,
    hours AS turnaround_hrs
FROM turnarounds
