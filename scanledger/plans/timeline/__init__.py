"""Patient timeline: latest study dates per modality, gaps between studies, and incremental updates."""
