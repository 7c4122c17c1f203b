SELECT SalesOrder,
    SalesOrderType,
    SalesOrganization,
    DistributionChannel,
    OrganizationDivision,
    SoldToParty,
    CreationDate,
    LastChangeDateTime,
    RequestedDeliveryDate,
    OverallSDProcessStatus,
    OverallTotalDeliveryStatus,
    TotalNetAmount,
    TransactionCurrency
FROM sales_orders
