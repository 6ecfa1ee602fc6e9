"""What the jobs need from the cluster: a session, shared scratch space and size estimates."""
