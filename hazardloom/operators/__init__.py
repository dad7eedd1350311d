"""DataFrame transformations for cohort assembly, feature screening, data splits and survival estimation."""
