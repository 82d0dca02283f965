"""Reports on the weekly rankings."""
