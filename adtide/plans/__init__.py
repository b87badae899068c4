"""Plans that write: the warehouse tables, scheduled sync jobs and ad-hoc SQL."""
