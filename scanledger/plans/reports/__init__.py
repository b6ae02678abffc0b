"""XML report processing: field extraction, parsing quality and clinical follow-up."""
