"""Sources and sinks: delivered files, the bars layer, stored layers and exports."""
