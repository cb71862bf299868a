"""DataFrame -> DataFrame operators: silver cleaning, gold aggregates, KPIs,
attribution, change-feed analytics, identity resolution, sketches and quality."""
