SELECT * FROM demographic_versions
