"""Fleet sweeps: diagnostics collected from many servers, merged into reports and exports."""
