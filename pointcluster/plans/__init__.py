"""Jobs over the workload's tables. Each public function returns a DataFrame."""
