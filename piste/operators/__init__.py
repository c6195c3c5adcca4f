"""The rental jobs, one module per area of the business."""
